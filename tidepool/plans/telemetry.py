"""Telemetry jobs: detections append, voltage merge, incremental environment load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions.time import utc_date
from tidepool.operators import fish, telemetry as tel
from tidepool.session import materialize, new_run_dir
from tidepool.sinks.keyed import append_new_keys, export_partitioned, merge_by_key
from tidepool.sinks.versioned import path_exists
from tidepool.sources.remote import fetch_by_slice
from tidepool.sources.tables import SCHEMAS, read_table, table_path

DETECTIONS_STORED = ("tag string, detected_at timestamp, site string, reader string, antenna int, "
                     "fetched_at timestamp, tag_decimal string, detected_month string")
VOLTAGE_STORED = SCHEMAS["reader_voltage"] + ", read_year int"


def load_detections(spark: SparkSession, target: str, fetched: DataFrame) -> None:
    """Append detections once per (tag, detected_at), with their decimal tag."""
    batch = tel.sync_detections(fetched).withColumn(
        "detected_month", F.date_format(utc_date(F.col("detected_at")), "yyyy-MM"))
    append_new_keys(spark, target, batch, list(tel.DETECTION_KEY), "detected_at",
                    ["detected_month"], DETECTIONS_STORED)


def merge_voltage(spark: SparkSession, target: str, fetched: DataFrame) -> None:
    """Merge reader voltage by (site, read_at); the latest fetch stays, whatever the order of loads."""
    batch = (tel.merged_reader_voltage(fetched)
             .withColumn("read_year", F.year(utc_date(F.col("read_at")))))
    merge_by_key(spark, target, batch, list(tel.VOLTAGE_KEY), ["site", "read_year"], VOLTAGE_STORED,
                 tel.VOLTAGE_ORDER)


def backfill_voltage(spark: SparkSession, target: str, transport: str, page_size: int = 1000) -> DataFrame:
    """Fetch the days missing from the stored voltage table and merge them into it.

    Each gap is one request series for its site and date range.  Returns one
    row per gap: site, from_day, to_day, n_loaded (new stored rows, null if the
    service refused) and error.  Gaps that could be filled are gone when the
    job runs again.
    """
    stored = spark.read.schema(VOLTAGE_STORED).parquet(target)
    texts = [F.col(c).cast("string") for c in ("from_day", "to_day")]
    gaps = materialize(tel.missing_days(stored).select("*", F.concat_ws("/", "site", *texts).alias("slice")), "voltage-gaps")
    params = F.to_json(F.struct("site", texts[0].alias("from"), texts[1].alias("to")))
    records, failures = fetch_by_slice(gaps.select("slice", params.alias("params")), transport, "reader_voltage", "offset",
                                       page_size, selector="data", total="total")
    fetched = (records.select("slice", F.from_json("record", SCHEMAS["reader_voltage"]).alias("r")).select("slice", "r.*")
               .join(gaps.drop("site"), "slice").where(utc_date(F.col("read_at")) >= F.col("from_day"))
               .where(utc_date(F.col("read_at")) < F.col("to_day")))
    merge_voltage(spark, target, fetched.select(*tel.VOLTAGE_COLUMNS))
    loaded = fetched.groupBy("slice").agg(F.count_distinct("site", "read_at").alias("n"))
    return gaps.join(loaded, "slice", "left").join(failures, "slice", "left").select(
        "site", "from_day", "to_day", F.when(F.col("error").isNull(), F.coalesce("n", F.lit(0))).alias("n_loaded"), "error")


def load_environment(spark: SparkSession, target: str, fetched: DataFrame,
                     per_site: bool = False) -> None:
    """Append the readings newer than the stored ones.

    The cursor is read from the stored table itself, so a load that stopped
    at any point can be repeated.
    """
    stored = (spark.read.schema(SCHEMAS["environment_readings"]).parquet(target)
              if path_exists(spark, target) else None)
    rows = tel.incremental_environment(fetched, per_site=per_site, stored=stored)
    rows.write.mode("append").parquet(target)


def sync_detections_job(spark: SparkSession, tables: str) -> DataFrame:
    target = new_run_dir(spark, "detections")
    load_detections(spark, target, read_table(spark, tables, "detections"))
    return spark.read.schema(DETECTIONS_STORED).parquet(target).select(
        *tel.DETECTION_COLUMNS, "tag_decimal")


def detection_tag_decimal_job(spark: SparkSession, tables: str) -> DataFrame:
    d = read_table(spark, tables, "detections", ["tag", "detected_at"])
    return tel.with_tag_decimal(d)


def fish_visits_job(spark: SparkSession, tables: str) -> DataFrame:
    return fish.fish_visits(read_table(spark, tables, "detections"), read_table(spark, tables, "environment_readings"))


def run_timing_job(spark: SparkSession, tables: str) -> DataFrame:
    return fish.run_timing(read_table(spark, tables, "detections"))


def sync_reader_voltage_job(spark: SparkSession, tables: str) -> DataFrame:
    target = new_run_dir(spark, "reader_voltage")
    merge_voltage(spark, target, read_table(spark, tables, "reader_voltage"))
    return spark.read.schema(VOLTAGE_STORED).parquet(target).select(*tel.VOLTAGE_COLUMNS)


def sync_environment_incremental_job(spark: SparkSession, tables: str) -> DataFrame:
    target = new_run_dir(spark, "environment_readings")
    load_environment(spark, target, read_table(spark, tables, "environment_readings"))
    return spark.read.schema(SCHEMAS["environment_readings"]).parquet(target)


EXPORT_SCHEMA = ("tag string, detected_at timestamp, reader string, antenna int, "
                 "fetched_at timestamp, tag_decimal string, site string, year int, month int, day int")
EXPORT_COLUMNS = [*tel.DETECTION_COLUMNS, "tag_decimal", "year", "month", "day"]


def export_detections_partitioned_job(spark: SparkSession, tables: str) -> DataFrame:
    target = new_run_dir(spark, "detections_export")
    rows = tel.detections_with_partitions(tel.sync_detections(read_table(spark, tables, "detections")))
    export_partitioned(rows, target, ["site", "year", "month", "day"])
    return spark.read.schema(EXPORT_SCHEMA).parquet(target).select(*EXPORT_COLUMNS)


TELEMETRY_TABLES = ("detections", "reader_voltage", "environment_readings", "missing_table")


def telemetry_table_row_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return tel.table_row_counts(spark, {n: table_path(tables, n) for n in TELEMETRY_TABLES})


def sync_telemetry_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the three loads and report the stored row count of each table."""
    root = new_run_dir(spark, "telemetry")
    paths = {n: f"{root}/{n}" for n in TELEMETRY_TABLES[:3]}
    load_detections(spark, paths["detections"], read_table(spark, tables, "detections"))
    merge_voltage(spark, paths["reader_voltage"], read_table(spark, tables, "reader_voltage"))
    load_environment(spark, paths["environment_readings"],
                     read_table(spark, tables, "environment_readings"))
    return tel.table_row_counts(spark, paths)


def stream_detections_append_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the detections table into a fresh stored table; returns the result."""
    from tidepool.streaming.telemetry import single_file_source, stream_detections_append

    root = new_run_dir(spark, "detections_stream")
    stream_detections_append(spark, single_file_source(tables, "detections.parquet"), f"{root}/table",
                             f"{root}/checkpoint")
    return spark.read.schema(DETECTIONS_STORED).parquet(f"{root}/table").select(*tel.DETECTION_COLUMNS)


def stream_voltage_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream reader voltage into a fresh merged table; returns the result."""
    from tidepool.streaming.telemetry import single_file_source, stream_voltage_merge

    root = new_run_dir(spark, "voltage_stream")
    stream_voltage_merge(spark, single_file_source(tables, "reader_voltage.parquet"), f"{root}/table",
                         f"{root}/checkpoint")
    return spark.read.schema(VOLTAGE_STORED).parquet(f"{root}/table").select(*tel.VOLTAGE_COLUMNS)
