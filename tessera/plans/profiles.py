"""Whole profiles of a people table and of a medical exam table, each as one
table of named measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import numeric as nm
from tessera.functions import rules
from tessera.operators import profile, reshape, stats
from tessera.sources.tables import Tables

# ---- census -------------------------------------------------------------------

UNKNOWN = "?"
DEGREES = ("Bachelors", "Masters", "Doctorate")
RICH = ">50K"
SINGLE_MEASURES = ("mean_age_men", "bachelors_pct", "degree_rich_pct", "other_rich_pct", "fewest_hours_rich_pct")


def people_measures(people: DataFrame) -> DataFrame:
    """Named measures of a people table: its size per race, mean age of men,
    share of bachelors, share of high earners by degree, among those who work
    the fewest hours and in the country where it is highest, and the commonest
    occupation of high earners from India.

    '?' is a missing text and exact repeats count once. All groupings share one
    aggregation; what it yields (a row per race, hours, country and occupation)
    no longer grows with the people. Each such row then offers itself for its
    measures, and per measure the best offer stays: the fewest hours, the
    highest share, the largest count, ties by the smallest name. A measure of
    nobody is null; the two named tops are absent when nobody qualifies."""
    text = [f.name for f in people.schema.fields if f.dataType.typeName() == "string"]
    p = people.withColumns({c: F.nullif(F.col(c), F.lit(UNKNOWN)) for c in text}).distinct()
    degree = F.coalesce(F.col("education").isin(*DEGREES), F.lit(False))
    rich = F.coalesce(F.col("salary") == RICH, F.lit(False))
    groups = ["race", "hours_per_week", "native_country", "occupation"]
    g = p.groupingSets([[], *[[F.col(c)] for c in groups]], *groups).agg(
        *[(F.grouping(c) == 0).alias(f"_by_{c}") for c in groups],
        F.count(F.lit(1)).alias("n"), F.count_if(rich).alias("rich"), F.count_if(degree).alias("degrees"),
        F.count_if(degree & rich).alias("rich_degrees"), F.count("education").alias("educated"),
        F.count_if(F.col("education") == "Bachelors").alias("bachelors"),
        F.avg(F.when(F.col("sex") == "Male", F.col("age"))).alias("age_men"),
        F.count_if(rich & (F.col("native_country") == "India")).alias("rich_india"))

    def offer(measure: str, when: Column, value: Column, key: Column | None = None, order: Column = F.lit(0.0)) -> Column:
        named = F.lit(None).cast("string") if key is None else key
        return F.when(when, F.struct(F.lit(measure).alias("measure"), named.alias("detail"),
                                     order.cast("double").alias("order"), value.cast("double").alias("value")))

    whole = ~F.greatest(*[F.col(f"_by_{c}") for c in groups])
    share = nm.percent("rich", "n")
    offers = F.array(
        offer("race_count", F.col("_by_race") & F.col("race").isNotNull(), F.col("n"), F.col("race")),
        offer("mean_age_men", whole, F.col("age_men")),
        offer("bachelors_pct", whole, nm.percent("bachelors", "educated")),
        offer("degree_rich_pct", whole, nm.percent("rich_degrees", "degrees")),
        offer("other_rich_pct", whole, nm.percent(F.col("rich") - F.col("rich_degrees"), F.col("n") - F.col("degrees"))),
        offer("fewest_hours_rich_pct", F.col("_by_hours_per_week") & F.col("hours_per_week").isNotNull(), share,
              order=F.col("hours_per_week")),
        offer("top_country_rich_pct", F.col("_by_native_country") & F.col("native_country").isNotNull(), share,
              F.col("native_country"), -share),
        offer("top_occupation_india", F.col("_by_occupation") & F.col("occupation").isNotNull() & (F.col("rich_india") > 0),
              F.col("rich_india"), F.col("occupation"), -F.col("rich_india")))
    made = g.select(F.inline(F.filter(offers, lambda o: o.isNotNull())))
    nobody = people.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in SINGLE_MEASURES])).alias("measure"),
                                                 F.lit(None).cast("string").alias("detail"),
                                                 F.lit(float("inf")).alias("order"), F.lit(None).cast("double").alias("value"))
    each = F.when(F.col("measure") == "race_count", F.col("detail"))
    best = F.min_by(F.struct("detail", "value"), F.struct("order", "detail"))
    return made.unionByName(nobody).groupBy("measure", each.alias("_each")).agg(best.alias("_b")).select("measure", "_b.*")


def demographic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Whole profile of the census table as one table of measures."""
    return people_measures(Tables(spark, root).census_people)


DEMOGRAPHIC_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT sample_weight, age, nullif(education, '?') AS education, nullif(occupation, '?') AS occupation,
                  nullif(race, '?') AS race, nullif(sex, '?') AS sex, hours_per_week,
                  nullif(native_country, '?') AS native_country, nullif(salary, '?') AS salary
           FROM census_people),
q AS (SELECT *, COALESCE(salary = '>50K', false)::INT * 100.0 AS rich,
             COALESCE(education IN ('Bachelors', 'Masters', 'Doctorate'), false) AS degree FROM p)
SELECT 'race_count' AS measure, race AS detail, CAST(count(*) AS DOUBLE) AS value FROM p WHERE race IS NOT NULL GROUP BY race
UNION ALL SELECT 'mean_age_men', NULL, avg(age) FROM p WHERE sex = 'Male'
UNION ALL SELECT 'bachelors_pct', NULL, avg((education = 'Bachelors')::INT) * 100 FROM p
UNION ALL SELECT 'degree_rich_pct', NULL, avg(rich) FROM q WHERE degree
UNION ALL SELECT 'other_rich_pct', NULL, avg(rich) FROM q WHERE NOT degree
UNION ALL SELECT 'fewest_hours_rich_pct', NULL, avg(rich) FROM q WHERE hours_per_week = (SELECT min(hours_per_week) FROM p)
UNION ALL SELECT * FROM (SELECT 'top_country_rich_pct', native_country, avg(rich) AS v FROM q WHERE native_country IS NOT NULL
                         GROUP BY native_country ORDER BY v DESC, native_country LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'top_occupation_india', occupation, count(*) AS v FROM q
                         WHERE rich > 0 AND native_country = 'India' AND occupation IS NOT NULL
                         GROUP BY occupation ORDER BY v DESC, occupation LIMIT 1)
"""

# ---- medical exams --------------------------------------------------------------

FACTORS = ("cholesterol", "gluc", "smoke", "alco", "active")
EXAM_MEASURES = ("age", "gender", "height", "weight", "ap_hi", "ap_lo", *FACTORS, "cardio", "bmi", "overweight", "years_old")


def binary_factors(exams: DataFrame) -> DataFrame:
    """Cholesterol and glucose levels reduced to 0 (normal) and 1 (raised)."""
    return exams.withColumns({c: nm.binarize(c) for c in ("cholesterol", "gluc")})


def factor_counts(exams: DataFrame) -> DataFrame:
    """Exams per outcome, risk factor and value of the factor."""
    long = reshape.melt(exams, ["cardio"], FACTORS, "name", "level").dropna()
    return long.groupBy(F.col("cardio").alias("outcome"), "name", "level").agg(F.count(F.lit(1)).alias("value"))


def plausible_exams(exams: DataFrame) -> DataFrame:
    """Exams whose pressures are in order and whose height and weight each lie
    within the middle 95% of the whole table."""
    return profile.trim_outliers(exams, ["height", "weight"]).filter(F.col("ap_lo") <= F.col("ap_hi"))


def exam_measures(exams: DataFrame) -> DataFrame:
    """All measures of an exam, with body mass index, overweight and age in years."""
    e = exams.withColumn("bmi", rules.bmi("weight", "height"))
    return e.select("*", nm.threshold_flag("bmi", 25).alias("overweight"),
                    (F.col("age") / F.lit(365)).alias("years_old")).select(*EXAM_MEASURES)


def exam_profile(exams: DataFrame) -> DataFrame:
    """Section 'counts': exams per outcome, factor and level. Section
    'correlations': one row per pair of measures over the plausible exams."""
    e = binary_factors(exams)
    counts = factor_counts(e).select(F.lit("counts").alias("section"), "name", F.lit(None).cast("string").alias("other"),
                                     "outcome", "level", F.col("value").cast("double"))
    every = exam_measures(e)
    r = stats.co_moments(exam_measures(plausible_exams(e)), EXAM_MEASURES,
                         every.agg(*[F.avg(c).alias(c) for c in EXAM_MEASURES]))
    none = F.lit(None).cast("int")
    return counts.unionByName(r.select(F.lit("correlations").alias("section"), "name", "other", none.alias("outcome"),
                                       none.alias("level"), F.col("r").alias("value")))


def medical_profile(spark: SparkSession, root: str) -> DataFrame:
    """Whole medical exam profile: risk factors by outcome and correlations."""
    return exam_profile(Tables(spark, root).medical_exams)


MEDICAL_PROFILE_SQL = f"""
WITH e AS (SELECT * REPLACE (CASE WHEN cholesterol = 1 THEN 0 ELSE 1 END AS cholesterol,
                             CASE WHEN gluc = 1 THEN 0 ELSE 1 END AS gluc),
                  weight / ((height / 100) * (height / 100)) AS bmi, age / 365 AS years_old
           FROM medical_exams),
k AS (SELECT *, CASE WHEN bmi > 25 THEN 1 ELSE 0 END AS overweight FROM e
      WHERE ap_lo <= ap_hi
        AND height BETWEEN (SELECT quantile_cont(height, 0.025) FROM e) AND (SELECT quantile_cont(height, 0.975) FROM e)
        AND weight BETWEEN (SELECT quantile_cont(weight, 0.025) FROM e) AND (SELECT quantile_cont(weight, 0.975) FROM e))
""" + " UNION ALL ".join(
    [f"SELECT 'counts' AS section, '{f}' AS name, NULL AS other, cardio AS outcome, {f} AS level, "
     f"CAST(count(*) AS DOUBLE) AS value FROM e GROUP BY cardio, {f}" for f in FACTORS]
    + [f"SELECT 'correlations', '{a}', '{b}', NULL, NULL, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) "
       f"THEN corr({a}, {b}) END FROM k"
       for i, a in enumerate(EXAM_MEASURES) for b in EXAM_MEASURES[:i]])
