"""What a later delivery changes in figures already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import relational
from tessera.plans import scorecard
from tessera.session import work_path
from tessera.sources import ingest
from tessera.sources.report import staged
from tessera.sources.tables import Tables

FIGURE_KEY = ("country_code", "facility_id", "snapshot_date")
FIGURES = ("avg_volume", "total_bps")


def restated(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every key of either table with its figures before and after; a side that
    lacks the key is null. Missing key parts equal each other."""
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*FIGURE_KEY, *[df[c].alias(f"{prefix}_{c}") for c in FIGURES])

    j = relational.null_safe_join(side(old, "old"), side(new, "new"), FIGURE_KEY, "full")
    return j.select(*FIGURE_KEY, *[f"{p}_{c}" for c in FIGURES for p in ("old", "new")])


def speed_bps_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Published daily speed figures before and after a second volume delivery.

    Both deliveries go into one clean volume table, as they would arrive. The
    old figures are written before the second load, so they can't see its rows."""
    t = Tables(spark, root)
    target = work_path(spark, "restatement")

    def figures() -> DataFrame:
        volume = ingest.read_clean(spark, f"{target}/volume")
        return scorecard.speed_bps(scorecard.value_volume(t.value_snapshots, volume, t.facility_dim),
                                   t.performance_log).select(*FIGURE_KEY, *FIGURES)

    ingest.ingest_batch(spark, t.volume_facts, t.facility_dim, f"{target}/volume", "volume_facts")
    old = staged(figures(), f"{target}/before")
    ingest.ingest_batch(spark, t.volume_redelivery, t.facility_dim, f"{target}/volume", "volume_redelivery")
    return restated(old, figures())


def _figures_sql(volume_sql: str) -> str:
    return f"(WITH volume_facts AS ({volume_sql}) SELECT * FROM ({scorecard.SPEED_BPS_DAILY_SQL}))"


SPEED_BPS_RESTATEMENT_SQL = f"""
WITH first_load AS MATERIALIZED ({ingest.VOLUME_INGEST_SQL}), both_loads AS MATERIALIZED ({ingest.VOLUME_INGEST_RERUN_SQL}),
o AS {_figures_sql("SELECT * FROM first_load")}, n AS {_figures_sql("SELECT * FROM both_loads")}
SELECT COALESCE(o.country_code, n.country_code) AS country_code, COALESCE(o.facility_id, n.facility_id) AS facility_id,
       COALESCE(o.snapshot_date, n.snapshot_date) AS snapshot_date, o.avg_volume AS old_avg_volume,
       n.avg_volume AS new_avg_volume, o.total_bps AS old_total_bps, n.total_bps AS new_total_bps
FROM o FULL JOIN n ON o.country_code IS NOT DISTINCT FROM n.country_code AND o.facility_id IS NOT DISTINCT FROM n.facility_id
                  AND o.snapshot_date IS NOT DISTINCT FROM n.snapshot_date
"""
