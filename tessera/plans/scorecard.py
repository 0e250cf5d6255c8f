"""Daily operations scorecard per facility: speed in basis points, SLA targets,
approved quality units and buffer hours, as one long numbered metric table.

Every stage is a named DataFrame. Facts are aggregated to facility-day grain
before they meet each other, and the facility dimension (which does not grow
with the facts) is broadcast after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import numeric as nm
from tessera.functions import rules
from tessera.functions import time as tm
from tessera.operators import ordered, profile, relational, reshape
from tessera.plans import forecast
from tessera.plans.volume import SCORECARD_CUTOFF, scored_volume
from tessera.session import work_path
from tessera.sources.report import staged
from tessera.sources.tables import Tables

# Country codes of the value snapshots and the dimension's country names.
COUNTRY_NAMES = {"C1": "Country1", "C2": "Country2", "C3": "Country3", "C4": "Country4", "C5": "Country5"}
# Service-level targets in minutes per facility and process type.
SLA_CONFIG = (
    ("FAC001", "ProcessA", 90), ("FAC002", "ProcessA", 90), ("FAC003", "ProcessA", 95),
    ("FAC001", "ProcessB", 120), ("FAC002", "ProcessB", 120), ("FAC003", "ProcessB", 120),
)
# Quality events count from this moment; buffer events and process runs count
# when their date is after this day.
QUALITY_FROM = "2024-12-31 00:00:00"
AFTER_DAY = "2025-01-01 00:00:00"
METRICS = ("a", "b", "c", "d", "e")
KEYS = ("facility_id", "date", "week_number", "year")


def _ts(s: str):
    return F.lit(s).cast("timestamp_ntz")


def calendar_columns(ts: str) -> list:
    return [F.to_date(ts).alias("date"), F.year(ts).cast("int").alias("year"),
            tm.iso_week(ts).cast("int").alias("week_number")]


def hub_dim(facilities: DataFrame) -> DataFrame:
    """Distinct dimension rows that belong to a hub network."""
    return facilities.filter(F.col("hub_id").isNotNull()).distinct()


def rows_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Facility dimension rows missing any attribute, unchanged and with repeats
    kept; an empty string is a value, not a missing one."""
    return profile.rows_with_nulls(Tables(spark, root).facility_dim)


ROWS_WITH_NULLS_SQL = """
SELECT * FROM facility_dim
WHERE facility_id IS NULL OR facility_type IS NULL OR region_code IS NULL OR country IS NULL OR hub_id IS NULL
"""


def facility_hub_dim(spark: SparkSession, root: str) -> DataFrame:
    """Facilities that belong to a hub network, as distinct dimension rows."""
    return hub_dim(Tables(spark, root).facility_dim)


FACILITY_HUB_DIM_SQL = "SELECT DISTINCT * FROM facility_dim WHERE hub_id IS NOT NULL"


def enriched_volume(volume: DataFrame, facilities: DataFrame, cutoff: str = SCORECARD_CUTOFF) -> DataFrame:
    """Scored volume rows joined to every typed hub row of their facility."""
    dim = hub_dim(facilities).filter(F.col("facility_type").isNotNull())
    v = scored_volume(volume, cutoff)
    j = v.join(dim, "facility_id")
    return j.select("facility_id", F.to_date("metric_date").alias("date"), "volume_metric",
                    F.year("metric_date").cast("int").alias("year"),
                    tm.iso_week("metric_date").cast("int").alias("week_number"),
                    "facility_type", "region_code", "country", "hub_id")


def daily_volume_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying non-zero volume rows after the cut-off, joined to their hub facility attributes."""
    t = Tables(spark, root)
    return enriched_volume(t.volume_facts, t.facility_dim)


DAILY_VOLUME_ENRICHED_SQL = """
SELECT v.facility_id, CAST(v.metric_date AS DATE) AS date, v.volume_metric, CAST(year(v.metric_date) AS INTEGER) AS year,
       CAST(weekofyear(v.metric_date) AS INTEGER) AS week_number, d.facility_type, d.region_code, d.country, d.hub_id
FROM volume_facts v JOIN (SELECT DISTINCT * FROM facility_dim WHERE hub_id IS NOT NULL AND facility_type IS NOT NULL) d
  ON v.facility_id = d.facility_id
WHERE v.metric_type = 'type.category.subcategory' AND v.volume_metric IS NOT NULL AND v.volume_metric <> 0
  AND v.metric_date > TIMESTAMP '2024-12-31 00:00:00'
"""


def country_name(code) -> F.Column:
    return reshape.recode(code, COUNTRY_NAMES)


def value_volume(snapshots: DataFrame, volume: DataFrame, facilities: DataFrame,
                 cutoff: str = SCORECARD_CUTOFF) -> DataFrame:
    """Daily country value snapshots paired with each facility's mean weekly
    volume in that country and ISO week number (any year). The per-facility
    weekly means are computed before the pairing, which yields the same means
    as pairing every volume row and averaging afterwards."""
    typed = hub_dim(facilities).filter(F.col("facility_type").isNotNull())
    pairs = typed.select("facility_id", "country").distinct()
    countries = typed.select("country").distinct()
    snaps = (snapshots.filter(F.col("snapshot_date") > _ts(cutoff))
             .withColumn("_country", country_name(F.col("country_code"))))
    snaps = snaps.join(countries, snaps["_country"] == countries["country"], "left_semi")
    grouped = (snaps.groupBy("country_code", "snapshot_date", "_country")
               .agg(F.avg("total_value").alias("avg_value"))
               .withColumn("_week", tm.iso_week("snapshot_date")))
    ev = enriched_volume(volume, facilities, cutoff)
    weekly = ev.groupBy("facility_id", "week_number").agg(F.avg("volume_metric").alias("avg_volume"))
    fw = pairs.join(weekly, "facility_id").withColumnRenamed("country", "_pc").withColumnRenamed(
        "facility_id", "_pf")
    j = grouped.join(fw, (grouped["_country"] == fw["_pc"]) & (grouped["_week"] == fw["week_number"]), "left")
    return j.select("country_code", F.col("_pf").alias("facility_id"), "snapshot_date",
                    tm.iso_week("snapshot_date").cast("int").alias("week_number"),
                    F.year("snapshot_date").cast("int").alias("year"), F.to_date("snapshot_date").alias("date"),
                    "avg_value", "avg_volume")


def value_volume_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Daily country value snapshots paired with each facility's mean weekly volume."""
    t = Tables(spark, root)
    return value_volume(t.value_snapshots, t.volume_facts, t.facility_dim)


VALUE_VOLUME_WEEKLY_SQL = f"""
WITH dim AS (SELECT DISTINCT * FROM facility_dim WHERE hub_id IS NOT NULL AND facility_type IS NOT NULL),
ev AS ({DAILY_VOLUME_ENRICHED_SQL}),
s AS (SELECT country_code, snapshot_date,
             CASE country_code WHEN 'C1' THEN 'Country1' WHEN 'C2' THEN 'Country2' WHEN 'C3' THEN 'Country3'
                  WHEN 'C4' THEN 'Country4' WHEN 'C5' THEN 'Country5' ELSE country_code END AS cname, total_value
      FROM value_snapshots WHERE snapshot_date > TIMESTAMP '2024-12-31 00:00:00'),
g AS (SELECT country_code, snapshot_date, cname, AVG(total_value) AS avg_value FROM s
      WHERE cname IN (SELECT country FROM dim) GROUP BY 1, 2, 3),
fw AS (SELECT p.country, w.facility_id, w.week_number, w.avg_volume
       FROM (SELECT DISTINCT facility_id, country FROM dim) p
       JOIN (SELECT facility_id, week_number, AVG(volume_metric) AS avg_volume FROM ev GROUP BY 1, 2) w
         ON w.facility_id = p.facility_id)
SELECT g.country_code, fw.facility_id, g.snapshot_date, CAST(weekofyear(g.snapshot_date) AS INTEGER) AS week_number,
       CAST(year(g.snapshot_date) AS INTEGER) AS year, CAST(g.snapshot_date AS DATE) AS date, g.avg_value, fw.avg_volume
FROM g LEFT JOIN fw ON fw.country = g.cname AND fw.week_number = weekofyear(g.snapshot_date)
"""


def run_hours(performance: DataFrame) -> DataFrame:
    """Per facility and start day, the summed hours of each metric over the
    day's runs, each run's hours being the mean of its repeated reports."""
    p = performance.filter(F.col("facility_type").isNotNull() & (F.col("start_time") >= _ts(AFTER_DAY)))
    runs = p.groupBy(*forecast.RUN_KEY).agg(*[F.avg(f"metric_{m}_hours").alias(f"h_{m}") for m in METRICS])
    return (runs.groupBy("facility_id", F.to_date("start_time").cast("timestamp_ntz").alias("_run_day"))
            .agg(*[F.sum(f"h_{m}").alias(f"H_{m}") for m in METRICS]))


def speed_bps(value_vol: DataFrame, performance: DataFrame) -> DataFrame:
    """Speed metrics A to E in basis points: summed process hours of the
    snapshot day over the mean weekly volume. A snapshot taken at a time of
    day matches no run day."""
    h = run_hours(performance).withColumnRenamed("facility_id", "_hf")
    j = value_vol.join(h, (value_vol["facility_id"] == h["_hf"]) & (value_vol["snapshot_date"] == h["_run_day"]),
                       "left")
    total = F.col("H_a") + F.col("H_b") + F.col("H_c") + F.col("H_d") + F.col("H_e")
    return j.select(*value_vol.columns,
                    *[rules.basis_points(f"H_{m}", "avg_volume").alias(f"metric_{m}_bps") for m in METRICS],
                    rules.basis_points(total, "avg_volume").alias("total_bps"))


def speed_bps_daily(spark: SparkSession, root: str) -> DataFrame:
    """Speed metrics A to E in basis points per facility and snapshot day."""
    t = Tables(spark, root)
    return speed_bps(value_volume(t.value_snapshots, t.volume_facts, t.facility_dim), t.performance_log)


def _bps_sql(h: str) -> str:
    return f"CASE WHEN vv.avg_volume > 0 THEN {h} / vv.avg_volume * 10000 ELSE 0.0 END"


SPEED_BPS_DAILY_SQL = f"""
WITH vv AS ({VALUE_VOLUME_WEEKLY_SQL}),
runs AS (SELECT facility_id, CAST(CAST(start_time AS DATE) AS TIMESTAMP) AS run_day,
                {', '.join(f'AVG(metric_{m}_hours) AS h_{m}' for m in METRICS)}
         FROM performance_log WHERE facility_type IS NOT NULL AND start_time >= TIMESTAMP '2025-01-01 00:00:00'
         GROUP BY facility_id, country, facility_type, process_name, process_group, start_time, end_time),
h AS (SELECT facility_id, run_day, {', '.join(f'SUM(h_{m}) AS H_{m}' for m in METRICS)} FROM runs GROUP BY 1, 2)
SELECT vv.*, {', '.join(_bps_sql(f'h.H_{m}') + f' AS metric_{m}_bps' for m in METRICS)},
       {_bps_sql('(h.H_a + h.H_b + h.H_c + h.H_d + h.H_e)')} AS total_bps
FROM vv LEFT JOIN h ON h.facility_id = vv.facility_id AND h.run_day = vv.snapshot_date
"""


def quality_units(events: DataFrame, status: DataFrame, start: str = QUALITY_FROM) -> DataFrame:
    """Approved, de-duplicated units per facility and day."""
    a = forecast.approved_events(events, status, start)
    return (a.groupBy("facility_id", *calendar_columns("event_date"))
            .agg(F.sum("event_units").cast("long").alias("total_event_units"))
            .select("facility_id", "date", "week_number", "year", "total_event_units"))


def approved_quality_units(spark: SparkSession, root: str) -> DataFrame:
    """Units of approved quality events per facility and day, each distinct report once."""
    t = Tables(spark, root)
    return quality_units(t.quality_events, t.event_status)


APPROVED_QUALITY_UNITS_SQL = """
SELECT facility_id, CAST(event_date AS DATE) AS date, CAST(weekofyear(event_date) AS INTEGER) AS week_number,
       CAST(year(event_date) AS INTEGER) AS year, CAST(SUM(event_units) AS BIGINT) AS total_event_units
FROM (SELECT DISTINCT event_id, event_date, facility_id, category, root_cause, shift_id, event_units
      FROM quality_events q WHERE event_date >= TIMESTAMP '2024-12-31 00:00:00'
        AND EXISTS (SELECT 1 FROM event_status s WHERE s.event_id = q.event_id AND s.status = 'approved'))
GROUP BY 1, 2, 3, 4
"""

BUFFER_EVENT_KEY = ("facility_id", "process_path", "event_start", "event_end", "event_family", "event_cause",
                    "event_description", "facility_type", "region_code", "country", "hub_id")


def buffer_hours(buffer: DataFrame, facilities: DataFrame) -> DataFrame:
    """Hours lost per hub facility, day and region; repeated reports of one
    event count once, at the mean of their minutes."""
    dim = hub_dim(facilities)
    b = buffer.filter(F.col("event_start") >= _ts(AFTER_DAY)).join(dim, "facility_id")
    per_event = b.groupBy(*BUFFER_EVENT_KEY).agg(F.avg(F.col("minutes_affected") / 60.0).alias("_h"))
    return (per_event.groupBy("facility_id", *calendar_columns("event_start"), "region_code")
            .agg(F.sum("_h").alias("total_buffer_hours"))
            .select("facility_id", "date", "week_number", "year", "region_code", "total_buffer_hours"))


def buffer_hours_daily(spark: SparkSession, root: str) -> DataFrame:
    """Hours lost to buffer events per hub facility, day and region."""
    t = Tables(spark, root)
    return buffer_hours(t.buffer_events, t.facility_dim)


BUFFER_HOURS_DAILY_SQL = """
SELECT facility_id, CAST(event_start AS DATE) AS date, CAST(weekofyear(event_start) AS INTEGER) AS week_number,
       CAST(year(event_start) AS INTEGER) AS year, region_code, SUM(h) AS total_buffer_hours
FROM (SELECT b.facility_id, process_path, event_start, event_end, event_family, event_cause, event_description,
             facility_type, region_code, country, hub_id, AVG(minutes_affected / 60.0) AS h
      FROM buffer_events b JOIN (SELECT DISTINCT * FROM facility_dim WHERE hub_id IS NOT NULL) d
        ON b.facility_id = d.facility_id
      WHERE event_start >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY ALL)
GROUP BY 1, 2, 3, 4, 5
"""


def buffer_weeks(daily: DataFrame) -> DataFrame:
    """Weekly totals of the daily buffer hours per facility and region, with the
    change from the calendar week just before: null where that week has no row,
    so a change never spans a gap."""
    week = F.date_trunc("week", "date").cast("date")
    w = daily.groupBy("facility_id", "region_code", week.alias("week_start")).agg(
        F.sum("total_buffer_hours").alias("total_buffer_hours"))
    before = F.lag(F.struct("week_start", "total_buffer_hours")).over(
        Window.partitionBy("facility_id", "region_code").orderBy("week_start"))
    adjacent = before["week_start"] == F.date_sub("week_start", 7)
    return w.select("facility_id", "region_code", "week_start", tm.iso_week("week_start").cast("int").alias("week_number"),
                    "total_buffer_hours",
                    F.when(adjacent, F.col("total_buffer_hours") - before["total_buffer_hours"]).alias("change_hours"))


def buffer_hours_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Buffer hours per hub facility, region and ISO week with the change from the week before."""
    return buffer_weeks(buffer_hours_daily(spark, root))


BUFFER_HOURS_WEEKLY_SQL = f"""
WITH w AS (SELECT facility_id, region_code, CAST(date_trunc('week', date) AS DATE) AS week_start,
                  SUM(total_buffer_hours) AS h FROM ({BUFFER_HOURS_DAILY_SQL}) GROUP BY 1, 2, 3)
SELECT w.facility_id, w.region_code, w.week_start, CAST(weekofyear(w.week_start) AS INTEGER) AS week_number,
       w.h AS total_buffer_hours, w.h - p.h AS change_hours
FROM w LEFT JOIN w p ON p.facility_id = w.facility_id AND p.region_code IS NOT DISTINCT FROM w.region_code
                    AND p.week_start = w.week_start - 7
"""


def alignment(speed: DataFrame, buffer: DataFrame, quality: DataFrame) -> DataFrame:
    """Full outer alignment on facility, date, week and year. Joining by name
    coalesces the keys; region is the snapshot's country code, else the buffer
    region code."""
    s = speed.select(*KEYS, F.col("country_code").alias("_country"),
                     *[f"metric_{m}_bps" for m in METRICS], "total_bps")
    b = buffer.select(*KEYS, F.col("region_code").alias("_region"), "total_buffer_hours")
    j = s.join(b, list(KEYS), "full").join(quality.select(*KEYS, "total_event_units"), list(KEYS), "full")
    return j.select(*KEYS, F.coalesce("_country", "_region").alias("region"),
                    *[f"metric_{m}_bps" for m in METRICS], "total_bps", "total_buffer_hours", "total_event_units")


def aligned(t: Tables) -> DataFrame:
    vv = value_volume(t.value_snapshots, t.volume_facts, t.facility_dim)
    return alignment(speed_bps(vv, t.performance_log), buffer_hours(t.buffer_events, t.facility_dim),
                     quality_units(t.quality_events, t.event_status))


def facility_day_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Full outer alignment of speed bps, buffer hours and quality units per facility-day."""
    return aligned(Tables(spark, root))


def sla_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(SLA_CONFIG), "facility_id string, process_type string, sla_minutes int")


def sla_rows(al: DataFrame, sla: DataFrame) -> DataFrame:
    """One row per aligned facility-day and configured process type."""
    return al.join(F.broadcast(sla), "facility_id").select(
        *KEYS, "region", "process_type", "sla_minutes")


def scorecard_sla_rows(spark: SparkSession, root: str) -> DataFrame:
    """SLA target rows per aligned facility-day for the configured facilities and process types."""
    return sla_rows(aligned(Tables(spark, root)), sla_table(spark))


def target_attainment(runs: DataFrame, sla: DataFrame) -> DataFrame:
    """Per configured facility and process and day, how many runs kept their
    target in minutes. Runs without a usable duration are counted apart and
    leave the share alone."""
    r = runs.join(F.broadcast(sla), (runs["facility_id"] == sla["facility_id"])
                  & (runs["process_area"] == sla["process_type"])).drop(runs["facility_id"])
    measured = F.coalesce(F.col("total_downtime_minutes") >= 0, F.lit(False))
    g = r.groupBy("facility_id", "process_type", F.col("event_date").alias("date"), "sla_minutes").agg(
        F.count_if(measured).alias("n_runs"),
        F.count_if(measured & (F.col("total_downtime_minutes") <= F.col("sla_minutes"))).alias("n_within"),
        F.count_if(~measured).alias("n_unmeasured"))
    return g.withColumn("pct_within", nm.percent("n_within", "n_runs"))


def service_target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Share of process runs finished within their service target, per facility, process and day."""
    return target_attainment(forecast.downtime_runs(spark, root), sla_table(spark))


SERVICE_TARGET_ATTAINMENT_SQL = f"""
WITH sla(facility_id, process_type, sla_minutes) AS (VALUES {', '.join(str(c) for c in SLA_CONFIG)})
SELECT *, 100.0 * n_within / nullif(n_runs, 0) AS pct_within
FROM (SELECT s.facility_id, s.process_type, event_date AS date, s.sla_minutes,
             COUNT(*) FILTER (WHERE m >= 0) AS n_runs, COUNT(*) FILTER (WHERE m BETWEEN 0 AND s.sla_minutes) AS n_within,
             COUNT(*) FILTER (WHERE m IS NULL OR m < 0) AS n_unmeasured
      FROM (SELECT *, total_downtime_minutes AS m FROM ({forecast.DOWNTIME_RUNS_SQL})) r
      JOIN sla s ON s.facility_id = r.facility_id AND s.process_type = r.process_area GROUP BY 1, 2, 3, 4)
"""


def catalogue() -> list[dict]:
    """The metric catalogue: category, subcategory, metric, unit, three order
    keys and the value column of each metric row."""
    out = []
    for i, m in enumerate(METRICS):
        out.append(dict(category="Output", subcategory="Speed", metric=f"Performance Metric {m.upper()}", unit="bps",
                        category_order=1, subcategory_order=1, metric_order=i + 1, value=F.col(f"metric_{m}_bps")))
    out.append(dict(category="Output", subcategory="Quality", metric="Quality Events", unit="DPMO",
                    category_order=1, subcategory_order=3, metric_order=1,
                    value=F.col("total_event_units").cast("double")))
    cost = ("Resource Hours Type 1", "Resource Hours Type 2", "Resource Hours Type 3", "Buffer Management",
            "Resource Hours Type 4", "Resource Hours Type 5")
    for i, name in enumerate(cost):
        out.append(dict(category="Output", subcategory="Cost", metric=name,
                        unit="%" if name == "Buffer Management" else "hours",
                        category_order=1, subcategory_order=4, metric_order=i + 1, value=F.col("total_buffer_hours")))
    return out


def scorecard(al: DataFrame, sla: DataFrame) -> DataFrame:
    """The long metric table: one generator pass over the aligned facility-days
    for speed, quality and cost rows, plus the SLA rows; then a global number
    in catalogue, date, facility and process order."""
    base = al.withColumn("process_type", F.lit(None).cast("string"))
    rows = reshape.metric_rows(base, [*KEYS, "region", "process_type"], catalogue())
    s = sla_rows(al, sla).select(
        *KEYS, "region", "process_type", F.lit("Output").alias("category"), F.lit("Speed").alias("subcategory"),
        F.concat(F.lit("SLA - "), F.col("process_type")).alias("metric"), F.lit("mins").alias("unit"),
        F.lit(1).alias("category_order"), F.lit(2).alias("subcategory_order"), F.lit(1).alias("metric_order"),
        F.col("sla_minutes").cast("double").alias("metric_value"))
    allrows = rows.unionByName(s)
    order = [F.col(c).asc_nulls_last() for c in ("category_order", "subcategory_order", "metric_order", "date",
                                                 "facility_id", "process_type", "region", "metric_value")]
    n = ordered.number_rows(allrows, order, "row_num")
    return n.select("row_num", "category", "subcategory", "metric", "unit", "date", "week_number", "year",
                    "region", "facility_id", "process_type", "metric_value")


def ops_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Daily operations scorecard per facility as one long numbered metric table.

    The aligned facility-days are read three times (metric rows, SLA rows, and
    the sample that sets the numbering's range bounds), so they are written once
    as a table in the shared work folder and read back: one row per facility
    and day, far smaller than the fact tables they come from."""
    al = staged(aligned(Tables(spark, root)), work_path(spark, "ops_scorecard"))
    return scorecard(al, sla_table(spark))


def units_volume(units: DataFrame, ev: DataFrame) -> DataFrame:
    """Approved units per unit of qualifying volume for each facility; the two
    keyed totals are aligned by a full outer join."""
    u = units.groupBy("facility_id").agg(F.sum("total_event_units").cast("long").alias("units"))
    v = ev.groupBy("facility_id").agg(F.sum("volume_metric").alias("volume"))
    return u.join(v, "facility_id", "full").withColumn("units_per_volume", F.try_divide(F.col("units"), F.col("volume")))


def units_per_volume(spark: SparkSession, root: str) -> DataFrame:
    """Approved quality units per unit of qualifying volume for each facility."""
    t = Tables(spark, root)
    return units_volume(quality_units(t.quality_events, t.event_status),
                        enriched_volume(t.volume_facts, t.facility_dim))


UNITS_PER_VOLUME_SQL = f"""
SELECT COALESCE(u.facility_id, v.facility_id) AS facility_id, u.units, v.volume,
       CASE WHEN v.volume = 0 THEN NULL ELSE u.units / v.volume END AS units_per_volume
FROM (SELECT facility_id, CAST(SUM(total_event_units) AS BIGINT) AS units FROM ({APPROVED_QUALITY_UNITS_SQL}) GROUP BY 1) u
FULL OUTER JOIN (SELECT facility_id, SUM(volume_metric) AS volume FROM ({DAILY_VOLUME_ENRICHED_SQL}) GROUP BY 1) v
  ON u.facility_id = v.facility_id
"""
