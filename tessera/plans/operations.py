"""Outages of facilities and the weekly review over all operational reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import time as tm
from tessera.plans import forecast, scorecard, sites
from tessera.sources import ingest
from tessera.sources.tables import Tables

# ---- outages ------------------------------------------------------------------

BUFFER_EVENT = ("process_path", "event_start", "event_end", "event_family", "event_cause", "event_description")


def merged_stretches(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Intervals (by..., start, end, n_events, paths) joined where they overlap or
    touch, also by way of others. In order of their starts, a stretch ends where
    the next start lies beyond every end before it."""
    order = Window.partitionBy(*by).orderBy("start")
    ended = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > ended, F.lit(True)).cast("long")
    numbered = intervals.withColumn("_opens", opens).withColumn(
        "_stretch", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "_stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_events").alias("n_events"),
        F.array_distinct(F.flatten(F.collect_set("paths"))).alias("paths")).drop("_stretch")


def outages(events: DataFrame) -> DataFrame:
    """Continuous stretches in which some buffer event runs at a facility.

    Events are merged per facility and month first, so that a facility that
    holds most events is spread over tasks, and then the few stretches of all
    its months. An event counts in the month it starts in, only once."""
    e = events.filter(F.col("event_end") > F.col("event_start")).select("facility_id", *BUFFER_EVENT).distinct()
    e = e.select("facility_id", F.trunc("event_start", "month").alias("month"), F.col("event_start").alias("start"),
                 F.col("event_end").alias("end"), F.lit(1).cast("long").alias("n_events"),
                 F.array_compact(F.array("process_path")).alias("paths"))
    merged = merged_stretches(merged_stretches(e, ["facility_id", "month"]).drop("month"), ["facility_id"])
    return merged.select("facility_id", F.col("start").alias("outage_start"), F.col("end").alias("outage_end"),
                         tm.minutes_elapsed("start", "end").alias("outage_minutes"), "n_events",
                         F.size("paths").cast("long").alias("n_paths"))


def facility_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages per facility, overlapping buffer events merged so that lost time isn't counted twice."""
    return outages(Tables(spark, root).buffer_events)


FACILITY_OUTAGES_SQL = f"""
WITH e AS (SELECT DISTINCT facility_id, {', '.join(BUFFER_EVENT)} FROM buffer_events WHERE event_end > event_start),
o AS (SELECT *, COALESCE(event_start > max(event_end) OVER (PARTITION BY facility_id ORDER BY event_start, event_end
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS opens FROM e),
s AS (SELECT *, sum(opens) OVER (PARTITION BY facility_id ORDER BY event_start, event_end, opens DESC
                                 ROWS UNBOUNDED PRECEDING) AS stretch FROM o)
SELECT facility_id, min(event_start) AS outage_start, max(event_end) AS outage_end,
       epoch_us(max(event_end) - min(event_start)) / 60e6 AS outage_minutes, count(*) AS n_events,
       count(DISTINCT process_path) AS n_paths
FROM s GROUP BY facility_id, stretch
"""

# ---- weekly review ----------------------------------------------------------------

REVIEW_AFTER = "2024-12-31"
REVIEW = ("volume", "speed_bps", "quality_units", "buffer_hours", "forecast_days", "missed_days", "top_root_cause")


def by_week(df: DataFrame, facility: str, day: str, *keys: str, measures: Sequence[Column]) -> DataFrame:
    """Measures per facility, ISO week (its Monday) and further `keys` of the rows after the cut-off."""
    rows = df.filter(F.col(facility).isNotNull() & (F.col(day) > F.lit(REVIEW_AFTER).cast("date")))
    return rows.groupBy(F.col(facility).alias("facility_id"), F.date_trunc("week", day).cast("date").alias("week_start"), *keys).agg(*measures)


def leading_causes(causes: DataFrame) -> DataFrame:
    """Per site and week the root cause with the largest sum of basis points,
    compared at 6 decimals; ties take the smallest name."""
    sums = by_week(causes.filter("root_cause IS NOT NULL"), "site", "start_date", "root_cause",
                   measures=[F.round(F.sum(F.coalesce("metric_a_bps", F.lit(0.0))), 6).alias("bps")])
    return sums.groupBy("facility_id", "week_start").agg(
        F.min_by("root_cause", F.struct(-F.col("bps"), "root_cause")).alias("top_root_cause"))


def week_review(parts: Sequence[DataFrame]) -> DataFrame:
    """Weekly tables of different measures side by side. Each has one row per
    facility and week, so the rows are stacked and folded in one exchange,
    instead of one outer join per table; what none of them has stays null."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("facility_id", "week_start").agg(*[F.max(c).alias(c) for c in REVIEW])


def facility_week_review(spark: SparkSession, root: str) -> DataFrame:
    """Volume, speed, quality, buffer hours, missed forecasts and the leading root
    cause per facility and week, from all operational reports."""
    t = Tables(spark, root)
    volume = ingest.rule_failures(t.volume_facts.filter("metric_type = 'type.category.subcategory'"), t.facility_dim)
    volume = volume.filter(F.size("reasons") == 0).select(*ingest.VOLUME_COLUMNS).distinct()
    missed = F.count_if(F.col("forecast_a_alignment_status") == "Not Aligned")
    total = lambda column, name: [F.sum(column).alias(name)]
    return week_review([
        by_week(volume.withColumn("date", F.to_date("metric_date")), "facility_id", "date", measures=total("volume_metric", "volume")),
        by_week(scorecard.speed_bps_daily(spark, root), "facility_id", "date", measures=[F.avg("total_bps").alias("speed_bps")]),
        by_week(scorecard.approved_quality_units(spark, root), "facility_id", "date", measures=total("total_event_units", "quality_units")),
        by_week(scorecard.buffer_hours_daily(spark, root), "facility_id", "date", measures=total("total_buffer_hours", "buffer_hours")),
        by_week(forecast.forecast_accuracy_daily(spark, root), "facility_id", "forecast_date",
                measures=[F.count(F.lit(1)).alias("forecast_days"), F.nullif(missed, F.lit(0)).alias("missed_days")]),
        leading_causes(sites.root_cause_weekdays(spark, root))])


def _week_sql(rows: str, facility: str, day: str, measures: str) -> str:
    return (f"(SELECT {facility} AS facility_id, CAST(date_trunc('week', {day}) AS DATE) AS week_start, {measures} FROM ({rows}) "
            f"WHERE {facility} IS NOT NULL AND {day} > DATE '2024-12-31' GROUP BY 1, 2)")


_CAUSES_SQL = f"""(SELECT facility_id, week_start, root_cause AS top_root_cause
FROM (SELECT site AS facility_id, CAST(date_trunc('week', start_date) AS DATE) AS week_start, root_cause,
             round(SUM(COALESCE(metric_a_bps, 0)), 6) AS bps
      FROM ({sites.ROOT_CAUSE_WEEKDAYS_SQL}) WHERE root_cause IS NOT NULL AND start_date > DATE '2024-12-31' GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (PARTITION BY facility_id, week_start ORDER BY bps DESC, root_cause) = 1)"""

FACILITY_WEEK_REVIEW_SQL = f"""
SELECT facility_id, week_start, volume, speed_bps, CAST(quality_units AS BIGINT) AS quality_units, buffer_hours,
       forecast_days, missed_days, top_root_cause
FROM {_week_sql(ingest.VOLUME_INGEST_SQL + " AND v.metric_type = 'type.category.subcategory'", 'facility_id', 'load_date', 'SUM(volume_metric) AS volume')}
FULL JOIN {_week_sql(scorecard.SPEED_BPS_DAILY_SQL, 'facility_id', 'date', 'AVG(total_bps) AS speed_bps')} USING (facility_id, week_start)
FULL JOIN {_week_sql(scorecard.APPROVED_QUALITY_UNITS_SQL, 'facility_id', 'date', 'SUM(total_event_units) AS quality_units')} USING (facility_id, week_start)
FULL JOIN {_week_sql(scorecard.BUFFER_HOURS_DAILY_SQL, 'facility_id', 'date', 'SUM(total_buffer_hours) AS buffer_hours')} USING (facility_id, week_start)
FULL JOIN {_week_sql(forecast.FORECAST_ACCURACY_DAILY_SQL, 'facility_id', 'forecast_date', "COUNT(*) AS forecast_days, NULLIF(COUNT(*) FILTER (WHERE forecast_a_alignment_status = 'Not Aligned'), 0) AS missed_days")} USING (facility_id, week_start)
FULL JOIN {_CAUSES_SQL} USING (facility_id, week_start)
"""
