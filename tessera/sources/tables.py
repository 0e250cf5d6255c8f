"""Fixed schemas of the operations tables and a reader that applies them.

Reading with a declared schema skips inference and keeps column types stable
across files; Parquet still prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "facility_dim": "facility_id string, facility_type string, region_code string, "
                    "country string, hub_id string",
    "volume_facts": "facility_id string, volume_metric double, metric_date timestamp_ntz, "
                    "metric_type string",
    "value_snapshots": "country_code string, snapshot_date timestamp_ntz, total_value double",
    "performance_log": "facility_id string, country string, facility_type string, "
                       "process_name string, process_group string, start_time timestamp_ntz, "
                       "end_time timestamp_ntz, total_hours double, metric_a_hours double, "
                       "metric_b_hours double, metric_c_hours double, metric_d_hours double, "
                       "metric_e_hours double",
    "quality_events": "event_id bigint, facility_id string, event_date timestamp_ntz, "
                      "shift_id string, event_units bigint, category string, root_cause string",
    "event_status": "event_id bigint, status string",
    "buffer_events": "facility_id string, process_path string, event_family string, "
                     "event_cause string, event_description string, event_start timestamp_ntz, "
                     "event_end timestamp_ntz, minutes_affected double",
    "forecast_metrics": "region string, facility_id string, forecast_timestamp timestamp_ntz, "
                        "last_update_date timestamp_ntz, forecast_value_a double, "
                        "forecast_value_b double, actual_value_a double, actual_value_b double",
    "shift_readings": "row_no bigint, timestamp string, planned_value string, actual_value string, "
                      "override_column_1 string, override_column_2 string",
    "rate_intervals": "shift string, process_group string, dow string, variance_flag string, "
                      "day string, interval_start_local string, interval_end_local string, "
                      "week int, year_number_sun int, predicted_rate double, actual_rate double, "
                      "planned_rate double",
    "site_weekly": "site string, group_1 string, region string, target double, week_number int, "
                   "week string, date string, metric_b_value string, metric_b_last_year double, "
                   "yoy_change double",
    "root_causes": "site string, start string, `end` string, process_path string, category string, "
                   "subcategory string, root_cause string, commentary string, metric_a_bps double",
    "volume_redelivery": "facility_id string, volume_metric double, metric_date timestamp_ntz, "
                         "metric_type string",
    "price_responses": "response_id bigint, symbol string, requested_at timestamp_ntz, payload string",
    "census_people": "sample_weight bigint, age int, education string, occupation string, race string, "
                     "sex string, hours_per_week int, native_country string, salary string",
    "medical_exams": "exam_id bigint, age int, gender int, height double, weight double, ap_hi int, "
                     "ap_lo int, cholesterol int, gluc int, smoke int, alco int, active int, cardio int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
              "value double, props string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
              "o_orderdate timestamp_ntz, o_orderpriority string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                "c_mktsegment string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored under `root` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables under one root: Tables(spark, root).volume_facts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
