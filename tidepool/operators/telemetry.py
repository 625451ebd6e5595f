"""River telemetry: tag detections, reader voltage and environment readings.

The harvest delivers rows in batches identified by ``fetched_at``.  The
loaders here express each table's load rule as a whole-history result
(one aggregate per key, no replay of batches one by one), which is what a
sequential replay would leave behind, and the sinks in
:mod:`tidepool.sinks.keyed` apply the same rule to a stored table batch by
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.functions.tags import add_tag_decimal
from tidepool.functions.time import utc_date

DETECTION_KEY = ("tag", "detected_at")
DETECTION_COLUMNS = ["tag", "detected_at", "site", "reader", "antenna", "fetched_at"]
VOLTAGE_KEY = ("site", "read_at")
VOLTAGE_ORDER = ["fetched_at", "voltage", "temperature", "reader"]
VOLTAGE_COLUMNS = ["site", "reader", "read_at", "voltage", "temperature", "fetched_at"]
ENVIRONMENT_COLUMNS = ["site", "read_at", "water_temperature", "water_level", "conductivity",
                       "fetched_at"]


def with_tag_decimal(detections: DataFrame) -> DataFrame:
    return add_tag_decimal(detections, "tag", "tag_decimal")


def first_fetched_detections(detections: DataFrame) -> DataFrame:
    """One row per (tag, detected_at) with a tag: the earliest fetch wins,
    ties by smallest site, reader, antenna (nulls lowest).

    ``min_by`` is a plain aggregate, so Spark combines repeats map-side; a
    test tag that makes up a large share of all rows is still spread over
    many keys (its detection times) and never lands in one task.
    """
    rank = F.struct("fetched_at", "site", "reader", "antenna")
    return (detections.where(F.col("tag").isNotNull())
            .groupBy(*DETECTION_KEY)
            .agg(F.min_by(F.struct(*DETECTION_COLUMNS), rank).alias("r"))
            .select("r.*"))


def sync_detections(detections: DataFrame) -> DataFrame:
    return with_tag_decimal(first_fetched_detections(detections))


def latest_by_key(rows: DataFrame, keys: tuple[str, ...] | list[str], columns: list[str],
                  order: list[str]) -> DataFrame:
    """For each key (null parts form their own key), the row greatest by ``order``."""
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("r"))
            .select("r.*"))


def merged_reader_voltage(readings: DataFrame) -> DataFrame:
    """Reader voltage after applying every batch in fetch order: per (site,
    read_at) the row with the greatest fetched_at, then voltage, then
    temperature (nulls lowest)."""
    return latest_by_key(readings, VOLTAGE_KEY, VOLTAGE_COLUMNS, VOLTAGE_ORDER)


def missing_days(readings: DataFrame) -> DataFrame:
    """Gaps (site, from_day, to_day) of UTC days without any reading between a site's first and last day.

    ``to_day`` is the day after the last missing one.
    """
    days = readings.select("site", utc_date(F.col("read_at")).alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("site").orderBy("day"))
    return (days.withColumn("to_day", following).where(F.datediff("to_day", "day") > 1)
            .select("site", F.date_add("day", 1).alias("from_day"), "to_day"))


def _quantile_buckets(values: DataFrame, col: str, n: int) -> list:
    """Approximate quantile cut points of a column (at most ``n - 1`` values)."""
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    cuts = values.approxQuantile(col, probs, 0.001)
    return sorted(set(c for c in cuts if c is not None))


def _bucket_of(col: str, cuts: list) -> F.Column:
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col(col) >= F.lit(c), 1).otherwise(0)
    return bucket


def prior_maximum(batches: DataFrame, order_col: str, value_col: str,
                  partition_cols: list[str], buckets: int = 64) -> DataFrame:
    """For each row of ``batches``, the maximum of ``value_col`` over all rows
    with a smaller ``order_col`` in the same partition (null when none).

    A two-level scan that never puts all rows in one task: rows are cut into
    contiguous ranges of ``order_col`` at approximate quantiles; each range
    computes a running maximum on its own, and the per-range maxima (one row
    per range and partition) are combined into offsets that are joined back.
    """
    order_num = f"_{order_col}_num"
    with_num = batches.withColumn(order_num, F.col(order_col).cast("double"))
    cuts = _quantile_buckets(with_num, order_num, buckets)
    b = with_num.withColumn("_bucket", _bucket_of(order_num, cuts))
    keys = partition_cols + ["_bucket"]
    within = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_within", F.max(value_col).over(within))
    per_bucket = b.groupBy(*keys).agg(F.max(value_col).alias("_bucket_max"))
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.max("_bucket_max").over(before)).drop("_bucket_max")
    # ``offsets`` has one row per (partition, bucket): at most ``buckets`` rows
    # per partition value, so broadcasting it is bounded by the bucket count.
    out = b.join(F.broadcast(offsets), keys, "left")
    return out.select(*batches.columns,
                      F.greatest(F.col("_within"), F.col("_offset")).alias("prior_max"))


def incremental_environment(readings: DataFrame, per_site: bool = False,
                            buckets: int = 64, stored: DataFrame | None = None) -> DataFrame:
    """Environment readings after an incremental load in fetch order.

    Batches are the rows of one ``fetched_at``.  A batch keeps rows whose
    ``read_at`` is at or after the stored maximum and not already stored,
    one per ``read_at`` (smallest site, then smallest water temperature,
    nulls lowest).  Because every accepted row sets the maximum, a row is
    accepted exactly when its ``read_at`` is greater than the maximum
    ``read_at`` of all earlier batches, which :func:`prior_maximum` computes
    without replaying batches.  With ``per_site`` the cursor and the key are
    kept per site.  ``stored`` holds the readings of earlier runs; their
    maximum ``read_at`` is where this load starts.
    """
    part = ["site"] if per_site else []
    batch_max = readings.groupBy(*part, "fetched_at").agg(F.max("read_at").alias("batch_max"))
    cursors = prior_maximum(batch_max, "fetched_at", "batch_max", part, buckets)
    joined = readings.join(cursors.select(*part, "fetched_at", F.col("prior_max")),
                           [*part, "fetched_at"], "inner")
    cursor = F.col("prior_max")
    if stored is not None:
        if per_site:
            last = stored.groupBy(F.col("site").alias("_site")).agg(F.max("read_at").alias("_last"))
            joined = joined.join(last, F.col("site").eqNullSafe(F.col("_site")), "left")
        else:
            joined = joined.withColumn("_last", F.lit(stored.agg(F.max("read_at")).first()[0]).cast("timestamp"))
        cursor = F.greatest(cursor, F.col("_last"))
    fresh = joined.where(cursor.isNull() | (F.col("read_at") > cursor))
    key = [*part, "fetched_at", "read_at"]
    rank = F.struct("site", "water_temperature", "water_level", "conductivity")
    return (fresh.groupBy(*key)
            .agg(F.min_by(F.struct(*ENVIRONMENT_COLUMNS), rank).alias("r"))
            .select("r.*"))


def detections_with_partitions(detections: DataFrame) -> DataFrame:
    """Add year, month and day of detection in UTC for a partitioned layout."""
    day = utc_date(F.col("detected_at"))
    return detections.select("*", F.year(day).alias("year"), F.month(day).alias("month"),
                             F.dayofmonth(day).alias("day"))


def table_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Whether each table can be read, and its row count; errors count as missing."""
    rows = []
    for name, path in paths.items():
        try:
            n = spark.read.parquet(path).count()
            rows.append((name, True, n, n > 0))
        except Exception:
            rows.append((name, False, None, False))
    return spark.createDataFrame(
        rows, "table_name string, table_exists boolean, n_rows bigint, has_rows boolean")
