"""Quality events and their review status: counts, rates, spreads, encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import numeric as nm
from tessera.functions import rules
from tessera.functions import text as tx
from tessera.functions import time as tm
from tessera.operators import ordered, relational, reshape, stats
from tessera.sources.tables import Tables

# Units above this count make an event "high".
HIGH_UNITS = 100
# Fixed integer code of each shift.
SHIFT_CODES = {"DAY": 1, "SWING": 2, "NIGHT": 3}
# Status spellings folded into the standard value.
STATUS_SPELLINGS = {"Approved": "approved", " approved": "approved", "APPROVED": "approved"}
# The review outcomes a status may take.
ALLOWED_STATUSES = ("approved", "pending", "rejected")
# Statuses left out by status_not_in_list.
EXCLUDED_STATUSES = ("pending", "rejected")


def hotspots(events: DataFrame, k: int = 40) -> DataFrame:
    counts = events.groupBy("facility_id").agg(F.count(F.lit(1)).alias("n_events"))
    return relational.top_k(counts, [F.col("n_events").desc(), F.col("facility_id").asc()], k).select(
        "rank", "facility_id", "n_events")


def quality_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The forty facilities with the most quality event reports."""
    return hotspots(Tables(spark, root).quality_events)


QUALITY_HOTSPOTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, facility_id) AS INTEGER) AS rank, facility_id, n_events
FROM (SELECT facility_id, COUNT(*) AS n_events FROM quality_events GROUP BY 1)
ORDER BY n_events DESC, facility_id LIMIT 40
"""


def daily_units(events: DataFrame) -> DataFrame:
    """Units per calendar date; a date whose units are all null totals 0."""
    return (events.groupBy(F.to_date("event_date").alias("date"))
            .agg(F.coalesce(F.sum("event_units"), F.lit(0)).cast("double").alias("units")))


def weekday_spread(events: DataFrame) -> DataFrame:
    """Mean and box statistics of daily units per weekday."""
    d = daily_units(events).withColumn("weekday", tm.day_name("date")).withColumn(
        "weekday_order", tm.weekday_order("date").cast("int"))
    box = stats.box_stats(d, "units", ["weekday", "weekday_order"])
    means = d.groupBy("weekday").agg(F.avg("units").alias("mean_units"))
    return box.join(means, "weekday").select(
        "weekday", "weekday_order", F.col("n").alias("days"), "mean_units", "q1", "median", "q3",
        F.col("lower_whisker").cast("double"), F.col("upper_whisker").cast("double"), "n_outliers")


def weekday_unit_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per weekday, mean and box statistics of daily quality units."""
    return weekday_spread(Tables(spark, root).quality_events)


WEEKDAY_UNIT_SPREAD_SQL = """
WITH d AS (SELECT CAST(event_date AS DATE) AS date, CAST(COALESCE(SUM(event_units), 0) AS DOUBLE) AS t
           FROM quality_events GROUP BY 1),
w AS (SELECT dayname(date) AS weekday, CAST(isodow(date) AS INTEGER) AS weekday_order, t FROM d),
q AS (SELECT weekday, weekday_order, COUNT(*) AS days, AVG(t) AS mean_units, quantile_cont(t, 0.25) AS q1,
             quantile_cont(t, 0.5) AS median, quantile_cont(t, 0.75) AS q3 FROM w GROUP BY 1, 2)
SELECT q.weekday, q.weekday_order, q.days, q.mean_units, q.q1, q.median, q.q3,
       MIN(CASE WHEN t >= q1 - 1.5 * (q3 - q1) THEN t END) AS lower_whisker,
       MAX(CASE WHEN t <= q3 + 1.5 * (q3 - q1) THEN t END) AS upper_whisker,
       COUNT(*) FILTER (WHERE t < q1 - 1.5 * (q3 - q1) OR t > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN w USING (weekday, weekday_order) GROUP BY ALL
"""


def event_unit_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of event units from the smallest to the largest value."""
    return stats.histogram(Tables(spark, root).quality_events, "event_units", 10)


EVENT_UNIT_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(event_units AS DOUBLE) AS v FROM quality_events WHERE event_units IS NOT NULL),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 10 AS w FROM v HAVING COUNT(*) > 0),
b AS (SELECT CASE WHEN lo = hi THEN 1 ELSE LEAST(GREATEST(CAST(floor((v - lo) / w) AS INTEGER) + 1, 1), 10) END AS bin
      FROM v, s),
g AS (SELECT CAST(r.range AS INTEGER) AS bin, s.* FROM s, range(1, 11) r WHERE r.range = 1 OR s.lo <> s.hi)
SELECT g.bin, CASE WHEN lo = hi THEN lo ELSE lo + (g.bin - 1) * w END AS lower,
       CASE WHEN lo = hi THEN hi ELSE lo + g.bin * w END AS upper, COUNT(b.bin) AS count
FROM g LEFT JOIN b ON b.bin = g.bin GROUP BY ALL
"""

NUMBERING_ORDER = ("event_date", "event_id", "facility_id", "event_units", "shift_id", "category", "root_cause")


def numbered_events(events: DataFrame) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in NUMBERING_ORDER]
    out = ordered.number_rows(events, order, "row_num")
    return out.select("row_num", "event_id", "facility_id", "event_date", "shift_id", "event_units",
                      "category", "root_cause")


def numbered_quality_events(spark: SparkSession, root: str) -> DataFrame:
    """Every quality event row with a global row number in a total order."""
    return numbered_events(Tables(spark, root).quality_events)


NUMBERED_QUALITY_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY event_date NULLS LAST, event_id NULLS LAST, facility_id NULLS LAST,
                          event_units NULLS LAST, shift_id NULLS LAST, category NULLS LAST,
                          root_cause NULLS LAST) AS row_num,
       event_id, facility_id, event_date, shift_id, event_units, category, root_cause
FROM quality_events
"""


def shift_ordinal(spark: SparkSession, root: str, mapping: dict | None = None) -> DataFrame:
    """Each quality event's shift as a fixed integer (DAY 1, SWING 2, NIGHT 3)."""
    m = SHIFT_CODES if mapping is None else mapping
    e = Tables(spark, root).quality_events
    return e.select("event_id", "shift_id", reshape.ordinal_encode("shift_id", m).cast("int").alias("shift_code"))


SHIFT_ORDINAL_SQL = """
SELECT event_id, shift_id, CAST(CASE shift_id WHEN 'DAY' THEN 1 WHEN 'SWING' THEN 2 WHEN 'NIGHT' THEN 3 END AS INTEGER)
       AS shift_code FROM quality_events
"""


def category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each quality event category's share of event rows."""
    return stats.value_shares(Tables(spark, root).quality_events, "category", "n_rows", "share_pct")


CATEGORY_SHARES_SQL = """
SELECT category, COUNT(*) AS n_rows, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share_pct
FROM quality_events WHERE category IS NOT NULL GROUP BY 1
"""


def high_rate_by(events: DataFrame, key: str, threshold: int = HIGH_UNITS) -> DataFrame:
    """Share of rows per group above a unit threshold; no hits gives null."""
    return (events.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_if(F.col("event_units") > threshold).alias("n_high"))
            .withColumn("high_pct", nm.percent_nonzero("n_high", "n_rows")))


def high_unit_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of quality event rows per category affecting more than 100 units."""
    return high_rate_by(Tables(spark, root).quality_events, "category")


HIGH_UNIT_RATE_BY_CATEGORY_SQL = """
SELECT category, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE event_units > 100) AS n_high,
       CASE WHEN COUNT(*) FILTER (WHERE event_units > 100) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE event_units > 100) * 100.0 / COUNT(*) END AS high_pct
FROM quality_events GROUP BY 1
"""


def share_of_subset(events: DataFrame, shift: str = "NIGHT", threshold: int = HIGH_UNITS) -> DataFrame:
    sub = F.col("shift_id") == shift
    one = events.agg(F.count_if(sub).alias("subset"),
                     F.count_if(sub & (F.col("event_units") > threshold)).alias("hits"))
    pct = nm.round_even(nm.percent("hits", "subset"), 2)
    return one.select(F.col("subset").cast("long"), F.col("hits").cast("long"), pct.alias("pct")).withColumn(
        "pct_label", tx.format_pct("pct", 2))


def high_unit_share_of_subset(spark: SparkSession, root: str) -> DataFrame:
    """Among night-shift quality events, the percentage affecting more than 100 units."""
    return share_of_subset(Tables(spark, root).quality_events)


HIGH_UNIT_SHARE_OF_SUBSET_SQL = """
SELECT subset, hits, pct, CASE WHEN pct IS NOT NULL THEN printf('%.2f%%', pct) END AS pct_label
FROM (SELECT COUNT(*) FILTER (WHERE shift_id = 'NIGHT') AS subset,
             COUNT(*) FILTER (WHERE shift_id = 'NIGHT' AND event_units > 100) AS hits,
             CASE WHEN COUNT(*) FILTER (WHERE shift_id = 'NIGHT') = 0 THEN NULL ELSE
               round_even(COUNT(*) FILTER (WHERE shift_id = 'NIGHT' AND event_units > 100) * 100.0
                          / COUNT(*) FILTER (WHERE shift_id = 'NIGHT'), 2) END AS pct
      FROM quality_events)
"""


def most_common_root_cause(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent root cause among quality event rows."""
    return relational.most_common(Tables(spark, root).quality_events, "root_cause")


MOST_COMMON_ROOT_CAUSE_SQL = """
SELECT root_cause, COUNT(*) AS n_rows FROM quality_events WHERE root_cause IS NOT NULL
GROUP BY 1 ORDER BY n_rows DESC, root_cause LIMIT 1
"""


def band_counts(events: DataFrame, c: str = "event_units", bands=rules.SCORE_BANDS) -> DataFrame:
    """One row per band in order, with its count (0 when empty)."""
    one = events.agg(*[F.count_if(F.col(c).between(lo, hi)).alias(f"b{i}") for i, (_, lo, hi) in enumerate(bands)])
    structs = [F.struct(F.lit(lab).alias("band"), F.lit(i + 1).alias("band_order"),
                        F.col(f"b{i}").cast("long").alias("n_rows")) for i, (lab, _, _) in enumerate(bands)]
    return one.select(F.inline(F.array(*structs)))


def unit_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quality events counted in three score bands of units affected."""
    return band_counts(Tables(spark, root).quality_events)


UNIT_BAND_COUNTS_SQL = """
SELECT 'Negative' AS band, 1 AS band_order, COUNT(*) FILTER (WHERE event_units BETWEEN 1 AND 5) AS n_rows FROM quality_events
UNION ALL SELECT 'Neutral', 2, COUNT(*) FILTER (WHERE event_units BETWEEN 6 AND 8) FROM quality_events
UNION ALL SELECT 'Positive', 3, COUNT(*) FILTER (WHERE event_units BETWEEN 9 AND 10) FROM quality_events
"""


def weekly_counts(events: DataFrame, year: int = 2025) -> DataFrame:
    lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    e = events.filter((F.col("event_date") >= lo) & (F.col("event_date") < hi))
    return e.groupBy(tm.week_label("event_date").alias("week_label")).agg(F.count(F.lit(1)).alias("n_events"))


def weekly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quality event reports per week label in 2025."""
    return weekly_counts(Tables(spark, root).quality_events)


WEEKLY_EVENT_COUNTS_SQL = """
SELECT printf('%d-W%02d', year(event_date), weekofyear(event_date)) AS week_label, COUNT(*) AS n_events
FROM quality_events WHERE year(event_date) = 2025 GROUP BY 1
"""


def attribute_counts(events: DataFrame) -> DataFrame:
    long = reshape.melt(events.select("shift_id", "category", "root_cause"), ["shift_id"],
                        ["category", "root_cause"], "variable", "value")
    return long.groupBy("shift_id", "variable", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def event_attribute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per shift, attribute and attribute value, in long form."""
    return attribute_counts(Tables(spark, root).quality_events)


EVENT_ATTRIBUTE_COUNTS_SQL = """
SELECT shift_id, variable, value, COUNT(*) AS n_rows FROM (
  SELECT shift_id, 'category' AS variable, category AS value FROM quality_events
  UNION ALL SELECT shift_id, 'root_cause', root_cause FROM quality_events) GROUP BY ALL
"""


def event_log(quality: DataFrame, buffer: DataFrame) -> DataFrame:
    q = quality.select(F.lit("quality").alias("source"), "facility_id", F.col("event_date").alias("event_time"),
                       "category", F.col("event_units").alias("units"))
    b = buffer.select(F.lit("buffer").alias("source"), "facility_id", F.col("event_start").alias("event_time"),
                      F.col("event_family").alias("category"), F.col("minutes_affected").alias("minutes"))
    return q.unionByName(b, allowMissingColumns=True).select(
        "source", "facility_id", "event_time", "category", F.col("units").cast("long"),
        F.col("minutes").cast("double"))


def facility_event_log(spark: SparkSession, root: str) -> DataFrame:
    """One log of quality and buffer events, appended by column name."""
    t = Tables(spark, root)
    return event_log(t.quality_events, t.buffer_events)


FACILITY_EVENT_LOG_SQL = """
SELECT 'quality' AS source, facility_id, event_date AS event_time, category, event_units AS units,
       CAST(NULL AS DOUBLE) AS minutes FROM quality_events
UNION ALL
SELECT 'buffer', facility_id, event_start, event_family, CAST(NULL AS BIGINT), minutes_affected FROM buffer_events
"""


# ---- status ----------------------------------------------------------------

def status_not_in_list(spark: SparkSession, root: str, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Status rows whose value is not in an excluded list, keeping missing statuses."""
    s = Tables(spark, root).event_status
    return s.filter(relational.not_in("status", excluded))


STATUS_NOT_IN_LIST_SQL = """
SELECT event_id, status FROM event_status WHERE status IS NULL OR status NOT IN ('pending', 'rejected')
"""


def status_recode(spark: SparkSession, root: str, mapping: dict | None = None) -> DataFrame:
    """Listed status spellings replaced by the standard value, others kept."""
    m = STATUS_SPELLINGS if mapping is None else mapping
    s = Tables(spark, root).event_status
    return s.select("event_id", "status", reshape.recode("status", m).alias("clean_status"))


STATUS_RECODE_SQL = """
SELECT event_id, status, CASE WHEN status IN ('Approved', ' approved', 'APPROVED') THEN 'approved' ELSE status END
       AS clean_status FROM event_status
"""


def unexpected_status_values(spark: SparkSession, root: str, allowed=ALLOWED_STATUSES) -> DataFrame:
    """Status values outside the allowed set, with how often each occurs."""
    return relational.unexpected_values(Tables(spark, root).event_status, "status", allowed)


UNEXPECTED_STATUS_VALUES_SQL = """
SELECT status, COUNT(*) AS n_rows FROM event_status
WHERE status IS NULL OR status NOT IN ('approved', 'pending', 'rejected') GROUP BY 1
"""
