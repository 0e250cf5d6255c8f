"""Shift productivity: ingest the raw export, then planned versus actual per
production period and shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import numeric as nm
from tessera.functions import rules
from tessera.functions import time as tm
from tessera.operators import ordered
from tessera.plans._sql import exact_pct_change, exact_round_avg
from tessera.session import work_path
from tessera.sources.report import write_report
from tessera.sources.tables import Tables

# Lines of report preamble and header before the first reading.
PREAMBLE_LINES = 5
READING_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "M/d/yyyy H:mm")
TOLERANCE = 5.0


def body(raw: DataFrame, skip: int = PREAMBLE_LINES) -> DataFrame:
    """The export without its first `skip` lines (lowest row_no). The lines to
    drop are found with a top-k, not a sort of the whole export."""
    head = raw.select("row_no").orderBy("row_no").limit(skip)
    return raw.join(F.broadcast(head), "row_no", "left_anti")


def parsed(raw: DataFrame) -> DataFrame:
    b = body(raw).drop("override_column_1", "override_column_2")
    return b.withColumn("reading_ts", tm.parse_local_timestamp("timestamp", READING_LAYOUTS))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Readable rows with time, numbers, period and shift."""
    p = parsed(raw).filter(F.col("reading_ts").isNotNull())
    minute = tm.minute_of_day("reading_ts")
    return p.select(
        "row_no", "reading_ts", F.to_date("reading_ts").alias("reading_date"),
        F.date_format("reading_ts", "HH:mm").alias("time_label"),
        nm.to_number("planned_value").alias("planned_value"), nm.to_number("actual_value").alias("actual_value"),
        rules.assign_period(minute).alias("period"), rules.assign_shift(minute).alias("shift"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose timestamp cannot be read, with their line number and raw text."""
    p = parsed(raw).filter(F.col("reading_ts").isNull())
    return p.select("row_no", F.col("timestamp").alias("raw_timestamp"),
                    F.lit("unreadable timestamp").alias("reason"))


def ingest(raw: DataFrame, path: str) -> dict[str, str]:
    """Write the cleaned readings and the quarantined rows under `path`."""
    return write_report({"readings": clean_readings(raw), "quarantine": quarantine(raw)}, path)


def shift_readings_clean(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw shift export: skip the preamble, parse times and numbers,
    label period and shift, quarantine unreadable rows; returns the written
    readings table."""
    path = work_path(spark, "shift_readings")
    out = ingest(Tables(spark, root).shift_readings, path)
    return spark.read.parquet(out["readings"])


SHIFT_READINGS_CLEAN_SQL = """
WITH b AS (SELECT * FROM shift_readings WHERE row_no NOT IN (SELECT row_no FROM shift_readings ORDER BY row_no LIMIT 5)),
t AS (SELECT row_no, planned_value, actual_value,
             COALESCE(try_strptime(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                      try_strptime(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'),
                      try_strptime(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'), '%m/%d/%Y %H:%M')) AS ts
      FROM b),
c AS (SELECT row_no, ts, hour(ts) * 60 + minute(ts) AS m,
             CASE WHEN regexp_full_match(trim(planned_value, ' \t\n\r'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                  THEN CAST(trim(planned_value, ' \t\n\r') AS DOUBLE) END AS pv,
             CASE WHEN regexp_full_match(trim(actual_value, ' \t\n\r'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                  THEN CAST(trim(actual_value, ' \t\n\r') AS DOUBLE) END AS av
      FROM t WHERE ts IS NOT NULL)
SELECT row_no, ts AS reading_ts, CAST(ts AS DATE) AS reading_date, strftime(ts, '%H:%M') AS time_label,
       pv AS planned_value, av AS actual_value,
       CASE WHEN m >= 480 AND m < 635 THEN 'P1' WHEN m >= 660 AND m < 875 THEN 'P2'
            WHEN m >= 900 AND m < 1115 THEN 'P3' WHEN m >= 1115 AND m < 1205 THEN 'P4'
            WHEN m >= 1230 OR m < 110 THEN 'P5' WHEN m >= 135 AND m < 305 THEN 'P6' END AS period,
       CASE WHEN m >= 480 AND m < 1110 THEN 'Day' WHEN m >= 1140 OR m < 300 THEN 'Night' END AS shift
FROM c
"""


def shift_readings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the shift export whose time cannot be read, with their line
    number, raw text and reason, as the ingestion sets them aside."""
    return quarantine(Tables(spark, root).shift_readings)


SHIFT_READINGS_QUARANTINE_SQL = """
WITH b AS (SELECT * FROM shift_readings WHERE row_no NOT IN (SELECT row_no FROM shift_readings ORDER BY row_no LIMIT 5))
SELECT row_no, timestamp AS raw_timestamp, 'unreadable timestamp' AS reason FROM b
WHERE COALESCE(try_strptime(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
               try_strptime(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'),
               try_strptime(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'), '%m/%d/%Y %H:%M')) IS NULL
"""


def summary(clean: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Means per period and shift rounded half to even, the variance of the
    rounded means rounded again, and the alignment status."""
    c = clean.filter(F.col("period").isNotNull() & F.col("shift").isNotNull()
                     & F.col("planned_value").isNotNull() & F.col("actual_value").isNotNull())
    g = c.groupBy("period", "shift").agg(nm.mean_round_even("planned_value", 2).alias("planned_average"),
                                         nm.mean_round_even("actual_value", 2).alias("actual_average"))
    v = nm.exact_pct_change_round_even("actual_average", "planned_average", 2)
    return g.select("period", "shift", v.alias("variance_pct"), "planned_average", "actual_average").withColumn(
        "status", rules.alignment_status("variance_pct", tolerance)).orderBy("period", "shift")


def plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Planned versus actual averages per period and shift with variance and status,
    written as the named report table 'plan_vs_actual'."""
    s = summary(clean_readings(Tables(spark, root).shift_readings))
    out = write_report({"plan_vs_actual": s}, work_path(spark, "plan_vs_actual"))
    return spark.read.parquet(out["plan_vs_actual"]).orderBy("period", "shift")


PLAN_VS_ACTUAL_SQL = f"""
SELECT period, shift, {exact_pct_change('aa', 'pa', 2)} AS variance_pct,
       pa AS planned_average, aa AS actual_average,
       CASE WHEN abs({exact_pct_change('aa', 'pa', 2)}) <= 5 THEN 'Aligned' ELSE 'Not Aligned' END AS status
FROM (SELECT period, shift, {exact_round_avg('planned_value', 2)} AS pa, {exact_round_avg('actual_value', 2)} AS aa
      FROM ({SHIFT_READINGS_CLEAN_SQL})
      WHERE period IS NOT NULL AND shift IS NOT NULL AND planned_value IS NOT NULL AND actual_value IS NOT NULL
      GROUP BY 1, 2)
"""


def band_counts(clean: DataFrame) -> DataFrame:
    both = F.col("planned_value").isNotNull() & F.col("actual_value").isNotNull()
    return clean.groupBy("period", "shift").agg(F.count(F.lit(1)).alias("readings"),
                                                F.count_if(both).alias("with_values"))


def shift_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings per period and shift, including readings in no band."""
    return band_counts(clean_readings(Tables(spark, root).shift_readings))


SHIFT_BAND_COUNTS_SQL = f"""
SELECT period, shift, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE planned_value IS NOT NULL AND actual_value IS NOT NULL) AS with_values
FROM ({SHIFT_READINGS_CLEAN_SQL}) GROUP BY 1, 2
"""


def backfill_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Each missing actual reading filled with the next non-missing one in export order."""
    c = clean_readings(Tables(spark, root).shift_readings).select("row_no", "actual_value")
    return ordered.backfill(c, "actual_value", "row_no", "filled_actual").select(
        "row_no", "actual_value", "filled_actual")


BACKFILL_ACTUALS_SQL = f"""
SELECT row_no, actual_value,
       first(actual_value IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
         AS filled_actual
FROM ({SHIFT_READINGS_CLEAN_SQL})
"""
