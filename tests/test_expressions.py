"""Hand-worked cases for the column rules (tags, names, dates, plans, boxes)."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from tidepool.functions.geometry import hex_wkb_bbox_value
from tidepool.functions.names import citation_name_sql
from tidepool.functions.tags import tag_decimal
from tidepool.functions.text import analyze_value
from tidepool.operators import portal, publications as pubs


@pytest.mark.parametrize("tag,want", [
    ("3DD.003E550755", "989.001045759829"),
    ("3dd.003e550755", "989.001045759829"),
    ("3DD", None), ("1.2.3", None), ("3DZ.01", None), ("", None), (None, None),
    (" 3DD.01", None), ("3DD.01\n", None), ("0.0", "0.000000000000"),
    ("FFFFFFFFFFFFFFFF.1", "18446744073709551615.000000000001"),
])
def test_tag_decimal(spark, tag, want):
    df = spark.createDataFrame([(tag,)], "tag string")
    assert df.select(tag_decimal(F.col("tag"))).first()[0] == want


@pytest.mark.parametrize("name,want", [
    ("Kari Hansen", "Hansen, K."),
    ("Kari Marie Hansen", "Hansen, K.M."),
    ("Jan Piet van der Berg", "van der Berg, J."),
    ("Jan Piet Kees de Wit", "de Wit, J.P."),
    ("Van Berg", "Van Berg, V."),
    ("Solo", "Solo, S."),
    ("  Åse   Moe  ", "Moe, Å."),
    ("", None), ("   ", None), (None, None),
])
def test_citation_names(spark, name, want):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(F.expr(citation_name_sql("name"))).first()[0] == want


def _contributors(names_with_seq):
    import json
    return json.dumps([{"sequence": s, "identity": {"name": n}} for s, n in names_with_seq])


def test_author_lists(spark):
    rows = [
        ("a", _contributors([(1, "Kari Hansen")])),
        ("b", _contributors([(2, "Ola Berg"), (1, "Kari Hansen")])),
        ("c", _contributors([(3, "Per Dahl"), (1, "Kari Hansen"), (2, "Ola Berg"), (4, "  ")])),
        ("d", "[]"), ("e", None), ("f", "not json"),
    ]
    df = spark.createDataFrame(rows, "identifier string, contributors string")
    got = {r.identifier: (r.citation_authors, r.authors, r.n_authors)
           for r in pubs.author_lists(df).collect()}
    assert got["a"] == ("Hansen, K.", "Kari Hansen", 1)
    assert got["b"] == ("Hansen, K. & Berg, O.", "Kari Hansen, Ola Berg", 2)
    assert got["c"] == ("Hansen, K., Berg, O. & Dahl, P.", "Kari Hansen, Ola Berg, Per Dahl", 3)
    for k in "def":
        assert got[k] == (None, None, 0)


@pytest.mark.parametrize("doc,want", [
    ('{"year": "2020", "month": "5", "day": "17"}', ("2020", 5, 17, "2020-05-17")),
    ('{"year": "2020", "month": "5"}', ("2020", 5, None, "2020-01-01")),
    ('{"month": "5"}', (None, 5, None, None)),
    ('{"year": "2023", "month": "2", "day": "30"}', ("2023", 2, 30, None)),
    ('{}', (None, None, None, None)), (None, (None, None, None, None)),
    ('{"year": "20x0"}', ("20x0", None, None, None)),
])
def test_publication_dates(spark, doc, want):
    df = spark.createDataFrame([("x", doc)], "identifier string, publication_date string")
    r = pubs.publication_dates(df).first()
    got = (r.pub_year, r.pub_month, r.pub_day, r.pub_date.isoformat() if r.pub_date else None)
    assert got == want


def test_filter_any_of_ignores_bad_pairs(spark):
    df = spark.createDataFrame([("1", "AcademicArticle", None), ("2", "Other", "1504-3312"),
                                ("3", "Other", None), ("4", None, None)],
                               "identifier string, pub_instance_type string, print_issn string")
    kept = pubs.filter_any_of(df, ["pub_instance_type=academicarticle", "print_issn=1504-3312",
                                   "nosuchcolumn=x", "malformed"])
    assert sorted(r.identifier for r in kept.collect()) == ["1", "2"]
    assert pubs.filter_any_of(df, ["malformed"]).count() == 4


def test_facet_search_rejects_unknown_keys(spark):
    with pytest.raises(ValueError):
        pubs.validate_facets({"colour": "red"})
    with pytest.raises(ValueError):
        pubs.validate_facets({})


def test_package_normalisation(spark):
    # Made-up package rows covering list, date, extras and resource edge cases.
    rows = [("p1", "n1", "a, b", None, "", '[{"id": "r1"}, {"id": ""}, {"id": "r2"}]',
             [("k", "1"), ("k", "2"), ("base_name", "x")], "2024-02-30")]
    df = spark.createDataFrame(rows, "id string, name string, associated_parties string, datasets string, "
                                     "funding string, resources string, "
                                     "extras array<struct<key:string,value:string>>, embargo string")
    for c in ("location", "persons", "protocol", "scientific_name", "temporal_start", "temporal_end", "title"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("organization", F.lit(None).cast("struct<name:string,title:string>"))
    df = df.withColumn("tags", F.array().cast("array<struct<name:string>>"))
    r = portal.normalize_packages(df, "https://example.test/dataset/").first()
    assert r.associated_parties == ["a", "b"] and r.datasets == [] and r.funding == []
    assert r.extras == {"k": "2", "base_name": "x"} and r.extras_base_name == "x"
    assert r.resources_ids == "[r1, r2]" and r.embargo is None
    assert r.url == "https://example.test/dataset/n1"


def test_package_resource_overrides(spark):
    res = ('[{"id": "a", "size": 0, "Size": "12", "created": null, "Created": "2023-01-01"},'
           ' {"id": "b", "size": null, "Size": "None", "mimetype": "", "Media type": "text/csv"},'
           ' {"id": "", "size": 5, "Size": "9", "__force": true}]')
    df = spark.createDataFrame([("p", "n", res)], "id string, name string, resources string")
    got = {r.list_pos: r for r in portal.package_resources(df).collect()}
    assert (got[0].size, got[0].created) == ("12", "2023-01-01")
    assert (got[1].size, got[1].mimetype) == (None, "text/csv")
    assert (got[2].resource_id, got[2].size) == ("", "5")


def test_bbox_reader_both_byte_orders_and_srid():
    ring = [(1.0, 2.0), (3.0, 2.0), (3.0, 5.0), (1.0, 2.0)]
    little = struct.pack("<BII", 1, 3, 1) + struct.pack("<I", len(ring)) + b"".join(
        struct.pack("<dd", *p) for p in ring)
    big_srid = struct.pack(">BIII", 0, 3 | 0x20000000, 4326, 1) + struct.pack(">I", len(ring)) + b"".join(
        struct.pack(">dd", *p) for p in ring)
    assert hex_wkb_bbox_value(little.hex()) == [1.0, 2.0, 3.0, 5.0]
    assert hex_wkb_bbox_value(big_srid.hex().upper()) == [1.0, 2.0, 3.0, 5.0]
    assert hex_wkb_bbox_value("zz") is None
    assert hex_wkb_bbox_value(little.hex()[:20]) is None


def test_text_analysis():
    assert analyze_value("The Brown-Trout of Åland") == ["brown", "trout", "aland"]
    assert analyze_value("Café  déjà 2x") == ["cafe", "deja", "2x"]
    assert analyze_value(None) == []


def test_child_tables_and_json_lists(spark):
    from tidepool.operators.portal import child_tables, explode_json_list

    df = spark.createDataFrame([("p1", ["a", None, "b"], '{"items": [{"x": 1}, {"x": 2, "y": "z"}]}'),
                                ("p2", None, "not json")],
                               "id string, tagList array<string>, doc string")
    tables = child_tables(df, "id", "pkg")
    rows = sorted((r.parent_id, r.list_idx, r.value) for r in tables["pkg__tag_list"].collect())
    assert rows == [("p1", 0, "a"), ("p1", 2, "b")]
    items = explode_json_list(df, "doc", "$.items", "struct<x:int,y:string>", ["id"]).collect()
    assert [(r.id, r.pos, r.x, r.y) for r in items] == [("p1", 0, 1, None), ("p1", 1, 2, "z")]


def test_cascade_search_and_xml_text(spark):
    from tidepool.operators.catalog import cascade_search, xml_search_text

    datasets = spark.createDataFrame([("d1", "Wild salmon"), ("d2", "Moss")], "id string, title string")
    resources = spark.createDataFrame([("r1", "d1", "Counts"), ("r2", "d2", "salmon map"), ("r3", "d2", "Other")],
                                      "id string, dataset_id string, title string")
    tables = spark.createDataFrame([("t1", "r1"), ("t2", "r3"), ("t3", "r2")], "name string, resource_id string")
    kept, children = cascade_search(datasets, resources, tables, "salmon")
    assert sorted(r.resource_id for r in kept.collect()) == ["r1", "r2"]
    assert sorted(r.name for r in children.collect()) == ["t1", "t3"]
    x = spark.createDataFrame([("<a> Hello <b>big\n world</b></a>",)], "x string")
    assert x.select(xml_search_text(F.col("x"))).first()[0] == "Hello big world"


def test_utc_fields_ignore_session_zone(spark):
    import datetime as dt

    from tidepool.functions.time import utc_date

    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 30),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        # The instant stays 2024-12-31 23:30 UTC; Tokyo local time is already 2025.
        r = df.select(utc_date(F.col("ts")).alias("d"), F.year("ts").alias("local_year")).first()
        assert r.d == dt.date(2024, 12, 31) and r.local_year == 2025
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_append_incremental_cursor_and_boundary(spark):
    import datetime as dt
    import tempfile

    from tidepool.sinks.keyed import append_incremental

    t = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)
    target = tempfile.mkdtemp(prefix="inc-") + "/table"
    first = spark.createDataFrame([("a", t, 1.0), ("a", t + h, 2.0)], "site string, read_at timestamp, v double")
    assert append_incremental(spark, target, first, "read_at", ["site", "read_at"]) == 2
    # Made-up second batch: an old row, a repeat at the cursor, a new key at the cursor, a newer row.
    second = spark.createDataFrame([("a", t, 9.0), ("a", t + h, 9.0), ("b", t + h, 3.0), ("a", t + 2 * h, 4.0)],
                                   "site string, read_at timestamp, v double")
    assert append_incremental(spark, target, second, "read_at", ["site", "read_at"]) == 2
    assert append_incremental(spark, target, second, "read_at", ["site", "read_at"]) == 0
    rows = sorted((r.site, r.read_at, r.v) for r in spark.read.parquet(target).collect())
    assert rows == [("a", t, 1.0), ("a", t + h, 2.0), ("a", t + 2 * h, 4.0), ("b", t + h, 3.0)]


def test_report_records_row_counts(spark, sf0001):
    import tempfile

    from tidepool.plans.publications import REPORT_AS_OF, REPORT_FILTERS, current_publications, write_report
    from tidepool.sinks.versioned import read_current

    root = tempfile.mkdtemp(prefix="report-")
    record, counts = write_report(spark, current_publications(spark, sf0001), REPORT_FILTERS, REPORT_AS_OF, root)
    kept = read_current(spark, root, "publication_report").count()
    assert counts["kept"] == kept
    assert counts["total"] == current_publications(spark, sf0001).count()
    assert counts["filtered_out"] == counts["total"] - kept
