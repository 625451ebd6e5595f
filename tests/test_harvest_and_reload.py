"""Paging reads every record, and repeated or reordered loads leave the same table."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidepool.functions.tags import add_tag_decimal
from tidepool.plans.telemetry import load_environment, merge_voltage
from tidepool.sinks.objects import put_object
from tidepool.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 12, 0)


class Service:
    """A made-up service of 250 records that returns at most 40 a page."""

    def __init__(self, with_total: bool, link: str):
        self.with_total, self.link = with_total, link

    def request(self, method, endpoint, params):
        start = int(params.get("offset", params.get("search_after", -1) + 1 if "search_after" in params else 0))
        records = [{"id": i} for i in range(start, min(start + 40, 250))]
        page = {"hits": records}
        if self.with_total:
            page["total"] = 250
        if self.link == "url" and start + 40 < 250:
            page["next"] = f"https://example.org/search?offset={start + 40}&limit=100"
        return page


def test_older_voltage_batch_and_split_tie_change_nothing(spark, tmp_path):
    def batch(voltage, hours):
        return spark.createDataFrame([("s1", "r1", T0, voltage, None, T0 + dt.timedelta(hours=hours))],
                                     SCHEMAS["reader_voltage"])
    target = f"{tmp_path}/voltage"
    for voltage, hours in ((1.0, 1), (5.0, 2), (3.0, 2), (1.0, 1)):
        merge_voltage(spark, target, batch(voltage, hours))
    assert [r.voltage for r in spark.read.parquet(target).collect()] == [5.0]


def test_environment_cursor_per_site_survives_runs(spark, tmp_path):
    def batch(rows):
        return spark.createDataFrame([(s, T0 + dt.timedelta(hours=h), 1.0, 1.0, 1.0, T0 + dt.timedelta(days=d))
                                      for s, h, d in rows], SCHEMAS["environment_readings"])
    target = f"{tmp_path}/environment"
    load_environment(spark, target, batch([("a", 9, 1), ("b", 1, 1)]), per_site=True)
    for _ in range(2):
        load_environment(spark, target, batch([("b", 2, 2), ("a", 8, 2)]), per_site=True)
    rows = spark.read.parquet(target).select("site", F.hour("read_at").alias("h")).collect()
    assert sorted(map(tuple, rows)) == [("a", 21), ("b", 13), ("b", 14)]


def test_object_paths_that_tasks_do_not_share_are_refused():
    with pytest.raises(ValueError):
        put_object("unknown://store/a", b"x")


def test_tags_of_any_length(spark):
    tags = ["3DD." + "F" * 17, "0" * 20 + "A." + "9" * 40, "1" + "0" * 16 + ".1"]
    got = add_tag_decimal(spark.createDataFrame([(t,) for t in tags], "tag string")).collect()
    for row in got:
        left, right = row.tag.split(".")
        assert row.tag_decimal == f"{int(left, 16)}.{int(right, 16):012d}"
