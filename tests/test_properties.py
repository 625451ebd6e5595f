"""Properties: results independent of partitioning; merges idempotent."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tests.conftest import normalized_rows
from tidepool.operators import telemetry as tel
from tidepool.plans.telemetry import VOLTAGE_STORED, merge_voltage
from tidepool.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1)

readings = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", None]), st.integers(0, 5), st.one_of(st.none(), st.floats(0, 15)),
              st.integers(0, 3)),
    min_size=1, max_size=30)


def _voltage(spark, rows):
    # Made-up readings: (site, quarter-hour slot, voltage, fetch hour).
    data = [(site, f"{site}-r1" if site else None, T0 + dt.timedelta(minutes=15 * slot), v, None,
             T0 + dt.timedelta(hours=10 + fetch)) for site, slot, v, fetch in rows]
    return spark.createDataFrame(data, SCHEMAS["reader_voltage"])


@settings(max_examples=8, deadline=None)
@given(readings)
def test_latest_by_key_ignores_partitioning(spark, rows):
    df = _voltage(spark, rows)
    one = normalized_rows(tel.merged_reader_voltage(df.repartition(1)).collect())
    many = normalized_rows(tel.merged_reader_voltage(df.repartition(7)).collect())
    assert one == many


def test_merge_is_idempotent(spark):
    df = _voltage(spark, [("s1", 0, 12.0, 0), ("s1", 0, 12.5, 1), ("s2", 1, None, 0), (None, 2, 3.0, 2)])
    target = tempfile.mkdtemp(prefix="merge-") + "/table"
    merge_voltage(spark, target, df)
    first = normalized_rows(spark.read.schema(VOLTAGE_STORED).parquet(target).collect())
    merge_voltage(spark, target, df)
    again = normalized_rows(spark.read.schema(VOLTAGE_STORED).parquet(target).collect())
    assert first == again and len(first) == 3


def test_merge_replaces_by_key_and_keeps_others(spark):
    target = tempfile.mkdtemp(prefix="merge-") + "/table"
    merge_voltage(spark, target, _voltage(spark, [("s1", 0, 12.0, 0), ("s1", 1, 11.0, 0)]))
    merge_voltage(spark, target, _voltage(spark, [("s1", 0, 13.0, 1)]))
    got = sorted((r.site, r.read_at, r.voltage) for r in spark.read.schema(VOLTAGE_STORED).parquet(target).collect())
    assert got == [("s1", T0, 13.0), ("s1", T0 + dt.timedelta(minutes=15), 11.0)]


def test_interrupted_merge_is_completed_from_its_staging(spark):
    import json as _json

    from tidepool.session import new_run_dir
    from tidepool.sinks.versioned import write_text_file

    target = tempfile.mkdtemp(prefix="merge-") + "/table"
    merge_voltage(spark, target, _voltage(spark, [("s1", 0, 12.0, 0), ("s1", 1, 11.0, 0)]))
    # Simulate a swap that stopped after staging: the staged folder holds the merged partition.
    staged = _voltage(spark, [("s1", 0, 14.0, 2), ("s1", 1, 11.0, 0)]).withColumn("read_year", F.lit(2024))
    staging = new_run_dir(spark, "merge-staging")
    staged.write.partitionBy("site", "read_year").parquet(staging)
    entry = {"id": "interrupted", "staging": staging}
    write_text_file(spark, f"{target}_merges/interrupted.pending.json", _json.dumps(entry))
    merge_voltage(spark, target, _voltage(spark, [("s2", 3, 9.0, 3)]))
    got = sorted((r.site, r.voltage) for r in spark.read.schema(VOLTAGE_STORED).parquet(target).collect())
    assert got == [("s1", 11.0), ("s1", 14.0), ("s2", 9.0)]
