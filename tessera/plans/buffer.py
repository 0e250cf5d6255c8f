"""Buffer events: validation, repair, encodings and distributions of minutes lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import time as tm
from tessera.operators import ordered, profile, relational, reshape, stats
from tessera.sources.tables import Tables

BUFFER_COLUMNS = ("facility_id", "process_path", "event_family", "event_cause", "event_description",
                  "event_start", "event_end", "minutes_affected")
TEXT_COLUMNS = ("facility_id", "process_path", "event_family", "event_cause", "event_description")
# Event families, in the order of their indicator columns.
FAMILY_DOMAIN = ("Equipment", "Inbound Volume", "Staffing", "Systems", "Weather")
# Labels of the two minute bins, lower bin first, as the review names them.
MINUTE_BIN_LABELS = ("high", "low")


def buffer_duplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every buffer event row with a flag on each exact repeat after the first copy."""
    return relational.flag_repeats(Tables(spark, root).buffer_events, "is_repeat")


BUFFER_DUPLICATE_FLAGS_SQL = """
SELECT *, row_number() OVER (PARTITION BY facility_id, process_path, event_family, event_cause, event_description,
                             event_start, event_end, minutes_affected) > 1 AS is_repeat
FROM buffer_events
"""


def repair_minutes(df: DataFrame) -> DataFrame:
    """Negative minutes become the elapsed minutes from start to end when the
    end is known and not before the start, else null."""
    neg = F.col("minutes_affected") < 0
    ok_end = F.col("event_end").isNotNull() & (F.col("event_end") >= F.col("event_start"))
    fixed = F.when(neg, F.when(ok_end, tm.minutes_elapsed("event_start", "event_end"))).otherwise(
        F.col("minutes_affected"))
    return df.withColumn("repaired", F.coalesce(neg, F.lit(False))).withColumn("minutes_affected", fixed)


def buffer_minutes_repair(spark: SparkSession, root: str) -> DataFrame:
    """Impossible negative minutes replaced by the elapsed minutes between start and end."""
    b = repair_minutes(Tables(spark, root).buffer_events)
    return b.select("facility_id", "process_path", "event_family", "event_cause", "event_start", "event_end",
                    "minutes_affected", "repaired")


BUFFER_MINUTES_REPAIR_SQL = """
SELECT facility_id, process_path, event_family, event_cause, event_start, event_end,
       CASE WHEN minutes_affected < 0 THEN
            CASE WHEN event_end IS NOT NULL AND event_end >= event_start
                 THEN epoch_us(event_end - event_start) / 60e6 END
            ELSE minutes_affected END AS minutes_affected,
       COALESCE(minutes_affected < 0, false) AS repaired
FROM buffer_events
"""


def violations(df: DataFrame) -> DataFrame:
    """One row per row and broken rule, in a single pass over the table."""
    rules = F.array(
        F.when(F.col("event_end").isNotNull() & (F.col("event_end") < F.col("event_start")), F.lit("end_before_start")),
        F.when(F.col("minutes_affected") < 0, F.lit("negative_minutes")))
    return (df.select(F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"),
                      "facility_id", "process_path", "event_start", "event_end", "minutes_affected"))


def buffer_event_violations(spark: SparkSession, root: str) -> DataFrame:
    """Buffer events breaking duration rules: end before start, or negative minutes."""
    return violations(Tables(spark, root).buffer_events)


BUFFER_EVENT_VIOLATIONS_SQL = """
SELECT 'end_before_start' AS rule, facility_id, process_path, event_start, event_end, minutes_affected
FROM buffer_events WHERE event_end IS NOT NULL AND event_end < event_start
UNION ALL
SELECT 'negative_minutes', facility_id, process_path, event_start, event_end, minutes_affected
FROM buffer_events WHERE minutes_affected < 0
"""


def cause_codes_of(df: DataFrame) -> DataFrame:
    counts = df.groupBy("event_cause").agg(F.count(F.lit(1)).alias("n_rows"))
    known = ordered.number_rows(counts.filter(F.col("event_cause").isNotNull()), [F.col("event_cause").asc()], "_rn")
    known = known.select("event_cause", (F.col("_rn") - 1).cast("int").alias("code"), "n_rows")
    unknown = counts.filter(F.col("event_cause").isNull()).select("event_cause", F.lit(-1).alias("code"), "n_rows")
    return known.unionByName(unknown)


def cause_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer code of each event cause in sorted value order, null coded -1."""
    return cause_codes_of(Tables(spark, root).buffer_events)


CAUSE_CODES_SQL = """
SELECT event_cause, CAST(CASE WHEN event_cause IS NULL THEN -1
                              ELSE dense_rank() OVER (ORDER BY event_cause COLLATE "C") - 1 END AS INTEGER) AS code,
       n_rows
FROM (SELECT event_cause, COUNT(*) AS n_rows FROM buffer_events GROUP BY 1)
"""


def family_one_hot(spark: SparkSession, root: str, domain=FAMILY_DOMAIN) -> DataFrame:
    """One indicator column per event family for every buffer event."""
    b = Tables(spark, root).buffer_events
    return b.select("facility_id", "event_start", "event_family",
                    *reshape.one_hot("event_family", domain, "family_"))


FAMILY_ONE_HOT_SQL = """
SELECT facility_id, event_start, event_family,
       COALESCE(event_family = 'Equipment', false) AS family_equipment,
       COALESCE(event_family = 'Inbound Volume', false) AS family_inbound_volume,
       COALESCE(event_family = 'Staffing', false) AS family_staffing,
       COALESCE(event_family = 'Systems', false) AS family_systems,
       COALESCE(event_family = 'Weather', false) AS family_weather
FROM buffer_events
"""


def minutes_quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Two quantile bins of minutes affected, lower bin labelled 'high'."""
    b = Tables(spark, root).buffer_events.select("facility_id", "event_start", "minutes_affected")
    return reshape.quantile_bins(b, "minutes_affected", MINUTE_BIN_LABELS, "minutes_bin")


MINUTES_QUANTILE_BINS_SQL = """
SELECT facility_id, event_start, minutes_affected,
       CASE WHEN minutes_affected IS NULL THEN NULL WHEN minutes_affected <= m THEN 'high' ELSE 'low' END AS minutes_bin
FROM buffer_events, (SELECT quantile_cont(minutes_affected, 0.5) AS m FROM buffer_events)
"""


def validate_and_encode(df: DataFrame) -> DataFrame:
    """Whole validation job: flag exact repeats, repair negative durations, then
    add the cause code, family indicators and the minute quantile bin."""
    flagged = relational.flag_repeats(df, "is_repeat")
    fixed = repair_minutes(flagged)
    codes = cause_codes_of(df).select("event_cause", F.col("code").alias("cause_code"))
    coded = relational.null_safe_join(fixed, codes, ["event_cause"], "left")
    hot = coded.select("*", *reshape.one_hot("event_family", FAMILY_DOMAIN, "family_"))
    return reshape.quantile_bins(hot, "minutes_affected", MINUTE_BIN_LABELS, "minutes_bin")


def buffer_validate_encode(spark: SparkSession, root: str) -> DataFrame:
    """Validation and encoding job for buffer events."""
    return validate_and_encode(Tables(spark, root).buffer_events)


def text_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column."""
    return profile.text_describe(Tables(spark, root).buffer_events, TEXT_COLUMNS)


TEXT_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT COUNT({c}) FROM buffer_events) AS count,
  (SELECT COUNT(DISTINCT {c}) FROM buffer_events) AS n_distinct,
  (SELECT {c} FROM buffer_events WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, {c} COLLATE "C" LIMIT 1) AS top,
  (SELECT COUNT(*) FROM buffer_events WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC LIMIT 1) AS freq"""
    for c in TEXT_COLUMNS)


def cause_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each event cause, most frequent first."""
    counts = relational.value_counts(Tables(spark, root).buffer_events, "event_cause")
    ranked = ordered.number_rows(counts, [F.col("n_rows").desc(), F.col("event_cause").asc()], "rank")
    return ranked.select(F.col("rank").cast("int"), "event_cause", "n_rows")


CAUSE_VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, event_cause COLLATE "C") AS INTEGER) AS rank, event_cause, n_rows
FROM (SELECT event_cause, COUNT(*) AS n_rows FROM buffer_events WHERE event_cause IS NOT NULL GROUP BY 1)
"""


def top_buffer_facility(spark: SparkSession, root: str) -> DataFrame:
    """The facility with the largest total minutes lost to buffer events."""
    b = Tables(spark, root).buffer_events.filter(F.col("facility_id").isNotNull())
    totals = b.groupBy("facility_id").agg(F.sum("minutes_affected").alias("total_minutes")).filter(
        F.col("total_minutes").isNotNull())
    return totals.orderBy(F.col("total_minutes").desc(), F.col("facility_id").asc()).limit(1)


TOP_BUFFER_FACILITY_SQL = """
SELECT facility_id, SUM(minutes_affected) AS total_minutes FROM buffer_events WHERE facility_id IS NOT NULL
GROUP BY 1 HAVING COUNT(minutes_affected) > 0 ORDER BY total_minutes DESC, facility_id LIMIT 1
"""


def family_path_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean minutes affected per event family and process path (grouped bar data)."""
    b = Tables(spark, root).buffer_events
    return b.groupBy("event_family", "process_path").agg(F.count("minutes_affected").alias("n"),
                                                         F.avg("minutes_affected").alias("mean_minutes"))


FAMILY_PATH_MEANS_SQL = """
SELECT event_family, process_path, COUNT(minutes_affected) AS n, AVG(minutes_affected) AS mean_minutes
FROM buffer_events GROUP BY 1, 2
"""


def minutes_box_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of minutes affected per event family."""
    b = Tables(spark, root).buffer_events
    return stats.box_stats(b, "minutes_affected", ["event_family"]).select(
        "event_family", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


MINUTES_BOX_BY_FAMILY_SQL = """
WITH v AS (SELECT event_family, minutes_affected AS t FROM buffer_events WHERE minutes_affected IS NOT NULL),
q AS (SELECT event_family, COUNT(*) AS n, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median,
             quantile_cont(t, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.event_family, q.n, q.q1, q.median, q.q3,
       MIN(CASE WHEN t >= q1 - 1.5 * (q3 - q1) THEN t END) AS lower_whisker,
       MAX(CASE WHEN t <= q3 + 1.5 * (q3 - q1) THEN t END) AS upper_whisker,
       COUNT(*) FILTER (WHERE t < q1 - 1.5 * (q3 - q1) OR t > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON v.event_family IS NOT DISTINCT FROM q.event_family GROUP BY ALL
"""


def minutes_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of minutes affected on a 1000-point grid."""
    return stats.density(Tables(spark, root).buffer_events, "minutes_affected", 1000)


MINUTES_DENSITY_SQL = """
WITH v AS (SELECT minutes_affected AS v FROM buffer_events WHERE minutes_affected IS NOT NULL),
s AS (SELECT COUNT(*) AS n, stddev_samp(v) AS sd, MIN(v) AS lo, MAX(v) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo - (hi - lo) / 2 AS x0, 2 * (hi - lo) / 999 AS step FROM s
      WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(r.range AS INTEGER) AS grid_index, x0 + (r.range - 1) * step AS x, n, h FROM p, range(1, 1001) r)
SELECT grid_index, x, SUM(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY grid_index, x, n, h
"""
