"""Values of catalogue records, their XML, validation, objects and sync plans.

All datasets, resources and contacts are made up for the test.
"""

import datetime as dt
import json
import xml.etree.ElementTree as ET

import pytest
from tidepool.operators.catalog import map_listing
from tidepool.operators.layers import layer_hierarchy, registration_rows

CHANGED = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
DEFAULTS = {"organization": "River Lab", "url": "https://lab.example", "email": "lab@lab.example"}


def test_map_listing(spark):
    maps = spark.createDataFrame([("2", "web", "B", None, "u2"), ("1", "web", "A", "first", "u1"), ("3", "print", "C", "x", "u3"),
                                  ("4", "web", None, "y", "u4")], "id string, map_type string, title string, description string, uri string")
    assert [tuple(r) for r in map_listing(maps, "web").collect()] == [("1", "A", "first", "u1"), ("2", "B", "", "u2"), ("4", None, "y", "u4")]
    assert [r["id"] for r in map_listing(maps, "web", "id > '1'").collect()] == ["2", "4"]


def test_registration_rows(spark):
    layers = spark.createDataFrame([("/data/north/fish/vector/traps",), ("/data/south/fish/vector/traps",), ("/data/north/fish/raster/depth",)],
                                   "file string")
    rows = registration_rows(layer_hierarchy(layers, "/data"), "2024-05-06").collect()
    assert {(r["order"], r["id"]): (json.loads(r["create_fields"]), json.loads(r["update_fields"])) for r in rows} == {
        (0, "grass-fish"): ({"id": "grass-fish", "title": "fish", "version": "2024-05-06"}, {"title": "fish", "version": "2024-05-06"}),
        (1, "grass-fish-traps-vector"): (
            {"id": "grass-fish-traps-vector", "dataset_id": "grass-fish", "title": "traps", "kind": "tabular",
             "uri": "grass://traps@/data/north/fish?type=vector"},
            {"title": "traps", "uri": "grass://traps@/data/north/fish?type=vector"}),
        (1, "grass-fish-depth-raster"): (
            {"id": "grass-fish-depth-raster", "dataset_id": "grass-fish", "title": "depth", "kind": "raster",
             "uri": "grass://depth@/data/north/fish?type=raster"},
            {"title": "depth", "uri": "grass://depth@/data/north/fish?type=raster"})}
    assert len(rows) == 3
