"""Keyed writes to partitioned Parquet tables: merge, append-new-keys, export.

Each writer touches only the partitions a batch reaches.  Reads of the
stored table are limited to those partitions (or to the batch's key range)
with literal filters, so Parquet partition pruning and predicate pushdown
keep a small batch from scanning a large table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.session import new_run_dir
from tidepool.sinks.versioned import list_names, path_exists, read_text_file, write_text_file


def _touched_filter(df: DataFrame, partition_cols: Sequence[str]):
    """A predicate selecting the partitions present in ``df``.

    The distinct partition values are collected: their number is bounded by
    the table's partition count, not by its rows.
    """
    values = [tuple(r) for r in df.select(*partition_cols).distinct().collect()]
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, x in zip(partition_cols, v):
            term = term & F.col(c).eqNullSafe(F.lit(x))
        cond = cond | term
    return cond, len(values)


def clustered(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str] = ()) -> DataFrame:
    """Range-partition rows by the output layout so each folder is written by
    few tasks (few files), while a very large folder is still split across
    several tasks by the following ``order_cols``.  The partition count is
    explicit, since small partitions would otherwise be merged into one task
    that writes every folder."""
    cols = [*partition_cols, *order_cols]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def _swap_in(spark: SparkSession, target: str, staging: str, columns: Sequence[str],
             partition_cols: Sequence[str], schema: str | None) -> None:
    staged = (spark.read.schema(schema) if schema else spark.read).parquet(staging)
    (staged.select(*columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(target))


def merge_by_key(spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str],
                 partition_cols: Sequence[str], schema: str | None = None,
                 order: Sequence[str] = ()) -> None:
    """Rows of ``batch`` replace stored rows with the same key; others stay.

    With ``order``, the row greatest by those columns (nulls lowest) stays,
    stored or new, so batches may arrive in any order and be cut anywhere.

    ``batch`` must already hold one row per key.  Only partitions the batch
    reaches are rewritten: their merged content is first written to a
    staging folder (a path cannot be overwritten while it is read) and then
    swapped in with dynamic partition overwrite.  An append-only log next
    to the table records each staged merge before the swap and its
    completion after it, so a merge interrupted during the swap is
    completed from its staged content before the next one starts.
    Reapplying a batch leaves the table unchanged.
    """
    log = f"{target}_merges"
    if path_exists(spark, target):
        reader = spark.read.schema(schema) if schema else spark.read
        stored = reader.parquet(target)
        for entry in _unfinished_merges(spark, log):
            _swap_in(spark, target, entry["staging"], stored.columns, partition_cols, schema)
            write_text_file(spark, f"{log}/{entry['id']}.done.json", json.dumps(entry))
            stored = reader.parquet(target)
        touched, n = _touched_filter(batch, partition_cols)
        if n == 0:
            return
        kept = stored.where(touched)
        if order:
            merged = (kept.unionByName(batch.select(*stored.columns)).groupBy(*keys)
                      .agg(F.max_by(F.struct(*stored.columns), F.struct(*order)).alias("r")).select("r.*"))
        else:
            kept = kept.join(batch.select(*keys), _null_safe_keys(kept, batch, keys), "left_anti")
            merged = kept.unionByName(batch.select(*stored.columns))
        staging = new_run_dir(spark, "merge-staging")
        clustered(merged, partition_cols, keys).write.partitionBy(*partition_cols).parquet(staging)
        entry = {"id": staging.rstrip("/").rsplit("/", 1)[-1], "staging": staging}
        write_text_file(spark, f"{log}/{entry['id']}.pending.json", json.dumps(entry))
        _swap_in(spark, target, staging, stored.columns, partition_cols, schema)
        write_text_file(spark, f"{log}/{entry['id']}.done.json", json.dumps(entry))
    else:
        clustered(batch, partition_cols, keys).write.partitionBy(*partition_cols).parquet(target)


def _unfinished_merges(spark: SparkSession, log: str) -> list[dict]:
    names = set(list_names(spark, log))
    out = []
    for name in sorted(names):
        if name.endswith(".pending.json") and name.replace(".pending.json", ".done.json") not in names:
            out.append(json.loads(read_text_file(spark, f"{log}/{name}")))
    return out


def append_new_keys(spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str],
                    range_col: str, partition_cols: Sequence[str],
                    schema: str | None = None) -> None:
    """Append the rows of ``batch`` whose key is not stored yet.

    ``batch`` must already hold one row per key.  Stored rows are read only
    within the batch's ``range_col`` span, which prunes partitions and row
    groups; a rerun of the same batch appends nothing.
    """
    if path_exists(spark, target):
        lo, hi = batch.agg(F.min(range_col), F.max(range_col)).first()
        if lo is None:
            return
        reader = spark.read.schema(schema) if schema else spark.read
        stored = reader.parquet(target).where(F.col(range_col).between(F.lit(lo), F.lit(hi)))
        fresh = batch.join(stored.select(*keys), _null_safe_keys(batch, stored, keys), "left_anti")
        clustered(fresh, partition_cols, keys).write.mode("append").partitionBy(*partition_cols).parquet(target)
    else:
        clustered(batch, partition_cols, keys).write.partitionBy(*partition_cols).parquet(target)


def export_partitioned(df: DataFrame, target: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` laid out by ``partition_cols``, replacing only the
    partitions it contains (dynamic partition overwrite)."""
    (clustered(df, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(target))


def append_incremental(spark: SparkSession, target: str, batch: DataFrame, cursor_col: str,
                       keys: Sequence[str], schema: str | None = None) -> int:
    """Append the rows of one batch at or after the stored cursor, once per key.

    The cursor is the greatest ``cursor_col`` stored so far.  Rows before it
    are dropped; rows at it are dropped when their key is already stored
    (only the boundary is checked, with a filter the scan can push down).
    Within the batch one row per key is kept (smallest by the remaining
    columns).  Returns the number of rows appended.
    """
    columns = batch.columns
    rank = [c for c in columns if c not in keys]
    one_per_key = (batch.groupBy(*keys)
                   .agg(F.min_by(F.struct(*columns), F.struct(*rank)).alias("r")).select("r.*"))
    if path_exists(spark, target):
        reader = spark.read.schema(schema) if schema else spark.read
        stored = reader.parquet(target)
        cursor = stored.agg(F.max(cursor_col)).first()[0]
    else:
        stored, cursor = None, None
    fresh = one_per_key
    if cursor is not None:
        fresh = fresh.where(F.col(cursor_col) >= F.lit(cursor))
        boundary = stored.where(F.col(cursor_col) == F.lit(cursor)).select(*keys)
        fresh = fresh.join(boundary, _null_safe_keys(fresh, boundary, keys), "left_anti")
    staged = spark.read.schema(fresh.schema).parquet(_stage(spark, fresh))
    n = staged.count()
    if n:
        staged.select(*columns).write.mode("append").parquet(target)
    return n


def _stage(spark: SparkSession, df: DataFrame) -> str:
    path = new_run_dir(spark, "increment")
    df.write.parquet(path)
    return path
