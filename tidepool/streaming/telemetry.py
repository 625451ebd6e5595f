"""Streaming loads of telemetry files as they arrive.

Both jobs read new Parquet files from a landing folder with the file
source, process them in micro-batches with ``foreachBatch`` and keep their
progress in a checkpoint folder, so a stopped job resumes where it left
off.  Each micro-batch is written with the same keyed sinks as the batch
jobs: appends skip keys already stored and merges replace rows by key,
which makes a replayed micro-batch (after a failure between the write and
the checkpoint commit) change nothing.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.plans.telemetry import load_detections, merge_voltage
from tidepool.sinks.versioned import read_text_file, write_text_file
from tidepool.sources.tables import SCHEMAS


def single_file_source(folder: str, name: str) -> str:
    """A file-source path that matches exactly one file of ``folder``.

    The file source wants a folder or a glob; ``{name}`` is a glob that
    matches only that file.
    """
    return f"{folder.rstrip('/')}/{{{name}}}"


def _read_stream(spark: SparkSession, source: str, table: str, max_files: int | None) -> DataFrame:
    """File-source stream of ``source``: a landing folder or a glob of files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_append(spark: SparkSession, source: str, table: str, target: str, checkpoint: str,
                  load, time_col: str, lateness: _dt.timedelta, max_files: int | None = None) -> None:
    """Resumable append of arriving rows of ``table`` through ``load(spark,
    target, rows)``, which must skip keys already stored; then stop.

    Rows older than the stored maximum of ``time_col`` minus ``lateness``
    are late and dropped, which also bounds how far back each micro-batch
    looks for stored keys.  The maximum is kept next to the table and
    advanced after each micro-batch; a replayed micro-batch appends nothing.
    """
    mark_path = f"{target}_watermark.json"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        text = read_text_file(spark, mark_path)
        stored_max = _dt.datetime.fromisoformat(json.loads(text)["max"]) if text else None
        batch.persist()
        try:
            rows = batch
            if stored_max is not None:
                rows = rows.where(F.col(time_col) >= F.lit(stored_max - lateness))
            load(spark, target, rows)
            newest = batch.agg(F.max(time_col)).first()[0]
        finally:
            batch.unpersist()
        if newest is not None and (stored_max is None or newest > stored_max):
            write_text_file(spark, mark_path, json.dumps({"max": newest.isoformat()}), overwrite=True)

    query = (_read_stream(spark, source, table, max_files).writeStream
             .foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    _run_available(query)


def stream_detections_append(spark: SparkSession, source: str, target: str, checkpoint: str,
                             lateness: _dt.timedelta = _dt.timedelta(days=365),
                             max_files: int | None = None) -> None:
    """Append arriving detections once per (tag, detected_at), then stop."""
    stream_append(spark, source, "detections", target, checkpoint, load_detections, "detected_at",
                  lateness, max_files)


def stream_voltage_merge(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Merge arriving reader-voltage files by (site, read_at), then stop."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_voltage(spark, target, batch)
        finally:
            batch.unpersist()

    query = (_read_stream(spark, source, "reader_voltage", max_files).writeStream
             .foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    _run_available(query)
