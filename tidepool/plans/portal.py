"""Data-portal jobs: package and resource snapshots, flattening, web metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import portal
from tidepool.session import new_run_dir
from tidepool.sinks.versioned import publish_tables, write_snapshot
from tidepool.sources.tables import read_table

# Public address of a dataset page on the portal; the package name is appended.
DATASET_URL_PREFIX = "https://data.example.org/dataset/"


def _snapshot(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    record = write_snapshot(spark, new_run_dir(spark, name), name, df)
    return spark.read.parquet(record["tables"][name])


def normalize_packages_job(spark, tables, url_prefix: str = DATASET_URL_PREFIX):
    rows = portal.normalize_packages(read_table(spark, tables, "packages"), url_prefix)
    return _snapshot(spark, "packages", rows)


def package_resources_job(spark, tables):
    return _snapshot(spark, "resources", portal.package_resources(read_table(spark, tables, "packages")))


def flatten_packages_job(spark, tables):
    return portal.flatten_records(read_table(spark, tables, "packages"), max_depth=0)


def web_metrics_daily_job(spark, tables):
    return _snapshot(spark, "web_metrics_daily",
                     portal.metrics_timeseries(read_table(spark, tables, "web_metrics")))


def web_metrics_breakdown_job(spark, tables):
    return _snapshot(spark, "web_metrics_breakdown",
                     portal.metrics_breakdown(read_table(spark, tables, "web_metrics")))


def snapshot_portal_job(spark, tables, url_prefix: str = DATASET_URL_PREFIX):
    """Replace the four portal tables together; returns per-table row counts."""
    packages = read_table(spark, tables, "packages")
    metrics = read_table(spark, tables, "web_metrics")
    root = new_run_dir(spark, "portal")
    record = publish_tables(spark, root, {
        "packages": portal.normalize_packages(packages, url_prefix),
        "resources": portal.package_resources(packages),
        "web_metrics_daily": portal.metrics_timeseries(metrics),
        "web_metrics_breakdown": portal.metrics_breakdown(metrics),
    })
    counts = [(name, spark.read.parquet(path).count()) for name, path in record["tables"].items()]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")
