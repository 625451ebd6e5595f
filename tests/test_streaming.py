"""Streaming loads equal the batch result, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.conftest import normalized_rows
from tidepool.operators import telemetry as tel
from tidepool.sources.tables import SCHEMAS
from tidepool.streaming.telemetry import stream_detections_append, stream_voltage_merge

T0 = dt.datetime(2024, 1, 1, 12, 0)


def _detections(spark):
    # Made-up detections: repeats across fetches, a re-fetched row, a null tag,
    # a tie on fetched_at broken by site, and a malformed tag.
    rows = [
        ("3DD.003E550755", T0, "s2", "s2-r1", 1, T0 + dt.timedelta(hours=1)),
        ("3DD.003E550755", T0, "s1", "s1-r1", 1, T0 + dt.timedelta(hours=1)),
        ("3DD.003E550755", T0, "s1", "s1-r1", 1, T0 + dt.timedelta(hours=5)),
        ("3dd.00000000ff", T0 + dt.timedelta(minutes=1), "s1", "s1-r2", None, T0 + dt.timedelta(hours=2)),
        (None, T0, "s1", "s1-r1", 1, T0 + dt.timedelta(hours=2)),
        ("NO READ", T0 + dt.timedelta(minutes=3), "s3", "s3-r1", 2, T0 + dt.timedelta(hours=3)),
        ("NO READ", T0 + dt.timedelta(minutes=3), "s3", "s3-r1", 2, T0 + dt.timedelta(hours=4)),
        ("3DD.003E550755", T0 + dt.timedelta(days=2), "s1", "s1-r1", 3, T0 + dt.timedelta(days=3)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["detections"])


def _land(df, folder, batches):
    """Write rows as one file per fetch window, oldest first."""
    ordered = df.orderBy("fetched_at").collect()
    size = max(1, len(ordered) // batches + 1)
    for i in range(0, len(ordered), size):
        part = df.sparkSession.createDataFrame(ordered[i:i + size], df.schema)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i:05d}")


def test_detection_stream_equals_batch_across_restart(spark):
    det = _detections(spark)
    root = tempfile.mkdtemp(prefix="stream-det-")
    landing, target, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    ordered = det.orderBy("fetched_at").collect()
    first, second = ordered[:4], ordered[4:]
    spark.createDataFrame(first, det.schema).coalesce(1).write.parquet(f"{landing}/a")
    stream_detections_append(spark, f"{landing}/*", target, ckpt, max_files=1)
    # Restart after more data arrived.
    spark.createDataFrame(second, det.schema).coalesce(1).write.parquet(f"{landing}/b")
    stream_detections_append(spark, f"{landing}/*", target, ckpt, max_files=1)
    # A third run with nothing new adds nothing.
    stream_detections_append(spark, f"{landing}/*", target, ckpt, max_files=1)
    got = spark.read.parquet(target).select(*tel.DETECTION_COLUMNS, "tag_decimal")
    want = tel.sync_detections(det)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
    keys = got.groupBy("tag", "detected_at").count().where("count > 1").count()
    assert keys == 0


def test_voltage_stream_equals_batch(spark):
    # Made-up readings: a key corrected in a later fetch, an exact repeat and a null voltage.
    rows = [
        ("s1", "s1-r1", T0, 12.0, None, T0 + dt.timedelta(hours=1)),
        ("s1", "s1-r1", T0, 12.5, 3.0, T0 + dt.timedelta(hours=2)),
        ("s1", "s1-r1", T0, 12.5, 3.0, T0 + dt.timedelta(hours=2)),
        ("s2", "s2-r1", T0, None, None, T0 + dt.timedelta(hours=1)),
        ("s2", "s2-r1", T0 + dt.timedelta(minutes=15), 0.0, 1.0, T0 + dt.timedelta(hours=3)),
        ("s1", "s1-r1", T0 + dt.timedelta(days=400), 13.0, 2.0, T0 + dt.timedelta(days=401)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["reader_voltage"])
    root = tempfile.mkdtemp(prefix="stream-volt-")
    _land(df, f"{root}/landing", 3)
    stream_voltage_merge(spark, f"{root}/landing/*", f"{root}/table", f"{root}/ckpt", max_files=1)
    got = spark.read.parquet(f"{root}/table").select(*tel.VOLTAGE_COLUMNS)
    want = tel.merged_reader_voltage(df)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
