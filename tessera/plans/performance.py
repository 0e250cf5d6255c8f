"""Profiling, sampling and statistics over the performance log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import time as tm
from tessera.operators import profile, relational, reshape, stats
from tessera.sources.tables import Tables

HOURS_COLUMNS = ("total_hours", "metric_a_hours", "metric_b_hours", "metric_c_hours", "metric_d_hours",
                 "metric_e_hours")
METRIC_HOURS = HOURS_COLUMNS[1:]
SAMPLE_SIZE = 50
SAMPLE_SEED = 42


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Name, type and non-null count of every column of the performance log."""
    return profile.column_profile(Tables(spark, root).performance_log)


def numeric_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each hours column."""
    return profile.numeric_describe(Tables(spark, root).performance_log, HOURS_COLUMNS)


NUMERIC_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, stddev_samp({c}) AS std, MIN({c}) AS min,
  quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, MAX({c}) AS max
  FROM performance_log""" for c in HOURS_COLUMNS)


def dropna_impact(spark: SparkSession, root: str) -> DataFrame:
    """Share of the performance log lost by dropping rows versus columns with missing values."""
    return profile.dropna_impact(Tables(spark, root).performance_log)


def drop_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """The performance log without every column that holds a missing value."""
    return profile.drop_null_columns(Tables(spark, root).performance_log)


def missing_by_country_of(perf: DataFrame) -> DataFrame:
    miss = profile.any_missing(perf)
    return (perf.groupBy("country").agg(F.count_if(miss).alias("rows_with_missing"),
                                        F.count(F.lit(1)).alias("total_rows"))
            .filter(F.col("rows_with_missing") > 0)
            .select("country", F.col("rows_with_missing").cast("long"), "total_rows"))


def missing_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Performance log rows with any missing value, counted per country."""
    return missing_by_country_of(Tables(spark, root).performance_log)


PERF_COLUMNS = ("facility_id", "country", "facility_type", "process_name", "process_group", "start_time", "end_time",
                "total_hours", "metric_a_hours", "metric_b_hours", "metric_c_hours", "metric_d_hours", "metric_e_hours")

MISSING_BY_COUNTRY_SQL = f"""
SELECT country, COUNT(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in PERF_COLUMNS)}) AS rows_with_missing,
       COUNT(*) AS total_rows
FROM performance_log GROUP BY 1 HAVING rows_with_missing > 0
"""

DROPNA_IMPACT_SQL = f"""
SELECT n_rows, CAST(13 AS INTEGER) AS n_columns, bad_rows, CAST(bad_columns AS INTEGER) AS bad_columns,
       CASE WHEN n_rows = 0 THEN NULL ELSE bad_rows * 100.0 / n_rows END AS rows_lost_pct,
       bad_columns * 100.0 / 13 AS columns_lost_pct
FROM (SELECT COUNT(*) AS n_rows,
             COUNT(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in PERF_COLUMNS)}) AS bad_rows,
             {' + '.join(f'(COUNT(*) FILTER (WHERE {c} IS NULL) > 0)::INT' for c in PERF_COLUMNS)} AS bad_columns
      FROM performance_log)
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"'{'timestamp_ntz' if c in ('start_time', 'end_time') else ('double' if 'hours' in c else 'string')}' AS data_type, "
    f"COUNT({c}) AS non_null, COUNT(*) AS n_rows FROM performance_log"
    for i, c in enumerate(PERF_COLUMNS))


def untyped_facility_runs(perf: DataFrame) -> DataFrame:
    """Typed rows of facilities that also report rows without a type."""
    untyped = perf.filter(F.col("facility_type").isNull()).select("facility_id").distinct()
    return perf.filter(F.col("facility_type").isNotNull()).join(untyped, "facility_id", "left_semi")


def runs_of_untyped_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Typed performance rows whose facility also reports rows missing the type."""
    return untyped_facility_runs(Tables(spark, root).performance_log)


RUNS_OF_UNTYPED_FACILITIES_SQL = """
SELECT * FROM performance_log p WHERE facility_type IS NOT NULL
  AND facility_id IN (SELECT facility_id FROM performance_log WHERE facility_type IS NULL)
"""


def sample_rows(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed
    and input: rows are ordered by a seeded hash of their content (ties by the
    content itself) and the first n kept, each task keeping only its own n best."""
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.orderBy(key, *[F.col(c).asc_nulls_last() for c in cols]).limit(n)


def sample_runs(spark: SparkSession, root: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of exactly fifty performance log rows."""
    return sample_rows(Tables(spark, root).performance_log, n, seed)


def sampled_run_maxima(spark: SparkSession, root: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """In a fifty-row sample of runs, the longest run and the largest total hours per process group."""
    s = sample_rows(Tables(spark, root).performance_log, n, seed)
    return (s.groupBy("process_group")
            .agg(F.count(F.lit(1)).alias("n_sampled"),
                 F.max(tm.minutes_elapsed("start_time", "end_time")).alias("longest_run_minutes"),
                 F.max("total_hours").alias("max_total_hours")))


SHORTEST_ORDER = ("total_hours", "facility_id", "start_time", "process_name", "end_time")


def shortest_runs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten runs with the smallest total hours."""
    p = Tables(spark, root).performance_log.filter(F.col("total_hours").isNotNull())
    order = [F.col(c).asc_nulls_last() for c in SHORTEST_ORDER] + [
        F.col(c).asc_nulls_last() for c in PERF_COLUMNS if c not in SHORTEST_ORDER]
    return relational.top_k(p, order, k).select("rank", *PERF_COLUMNS)


SHORTEST_RUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(SHORTEST_ORDER)}) AS INTEGER) AS rank, {', '.join(PERF_COLUMNS)}
FROM performance_log WHERE total_hours IS NOT NULL ORDER BY {', '.join(SHORTEST_ORDER)} LIMIT 10
"""


def hours_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations between the hours columns, lower triangle only."""
    return stats.correlation_pairs(Tables(spark, root).performance_log, HOURS_COLUMNS)


HOURS_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n_pairs, "
    f"CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
    f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM performance_log"
    for i, a in enumerate(HOURS_COLUMNS) for b in HOURS_COLUMNS[:i])


def weekday_totals(perf: DataFrame) -> DataFrame:
    """Hours of each metric summed per weekday of the start date, in long form."""
    w = perf.groupBy(tm.day_name(F.to_date("start_time")).alias("weekday")).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in METRIC_HOURS])
    return reshape.melt(w, ["weekday"], METRIC_HOURS, "measure", "total_hours")


def weekday_hours_totals(spark: SparkSession, root: str) -> DataFrame:
    """Process hours of each metric summed per weekday, long form for a stacked bar."""
    return weekday_totals(Tables(spark, root).performance_log)


WEEKDAY_HOURS_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT dayname(start_time) AS weekday, '{c}' AS measure, COALESCE(SUM({c}), 0.0) AS total_hours "
    f"FROM performance_log GROUP BY 1" for c in METRIC_HOURS)
