"""Jobs without a DuckDB statement, checked against plain-Python versions over the same tables."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from tidepool.plans import catalog, publications


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def test_trim_raster_payload_equals_python(spark, sf001):
    want = {}
    for r in _rows(sf001, "catalog_resources"):
        if r["kind"] != "raster" or r["metadata"] is None:
            continue
        try:
            doc = json.loads(r["metadata"])
        except ValueError:
            want[r["id"]] = ("text", r["metadata"])
            continue
        for band in doc.get("bands") or [] if isinstance(doc, dict) else []:
            if isinstance(band, dict) and isinstance(band.get("colorTable"), dict):
                band["colorTable"]["entries"] = []
        want[r["id"]] = ("json", doc)
    got = {}
    for r in catalog.trim_raster_payload_job(spark, sf001).collect():
        kind = want.get(r.id, ("json", None))[0]
        got[r.id] = (kind, r.metadata if kind == "text" else json.loads(r.metadata))
    assert got == want


def _sort_key(row):
    date, title = row[1], row[0]
    # pub_date descending (nulls last), then title ascending (nulls last).
    return (date is None, -(date.toordinal()) if date else 0, title is None, title or "")


def test_latest_distinct_is_a_valid_top_100(spark, sf001):
    full = publications.latest_distinct_publications_job(spark, sf001, limit=None).collect()
    top = publications.latest_distinct_publications_job(spark, sf001, limit=100).collect()
    rows = [tuple(r) for r in full]
    assert len(rows) == len(set(rows))
    assert rows == sorted(rows, key=_sort_key)
    head = [tuple(r) for r in top]
    assert len(head) == min(100, len(rows))
    cut = _sort_key(rows[len(head) - 1])
    assert all(_sort_key(r) <= cut for r in head)
    assert set(r for r in rows if _sort_key(r) < cut) <= set(head)


def _polygon_bbox(hex_text):
    """Bounds of a single-ring polygon WKB written in hex, read with numpy."""
    import numpy as np

    try:
        data = bytes.fromhex(hex_text)
    except ValueError:
        return None
    order = "<" if data[0] == 1 else ">"
    code = int.from_bytes(data[1:5], "little" if order == "<" else "big")
    offset = 5 + (4 if code & 0x20000000 else 0)
    if code & 0x0FFFFFFF != 3:
        return "other"
    offset += 8  # ring count and point count
    coords = np.frombuffer(data[offset:], dtype=np.dtype(f"{order}f8"))
    if len(coords) == 0 or len(coords) % 2:
        return None
    xs, ys = coords[0::2], coords[1::2]
    return [float(xs.min()), float(ys.min()), float(xs.max()), float(ys.max())]


def test_resource_bbox_equals_numpy_reading(spark, sf001):
    want = {}
    for r in _rows(sf001, "catalog_resources"):
        if r["extent"] is None:
            want[r["id"]] = [-180.0, -90.0, 180.0, 90.0]
        else:
            want[r["id"]] = _polygon_bbox(r["extent"])
    got = {r.id: r.bbox for r in catalog.resource_bbox_job(spark, sf001).collect()}
    checked = {k: v for k, v in want.items() if v != "other"}
    assert len(checked) > 0
    assert {k: got[k] for k in checked} == checked


def test_incremental_environment_equals_batch_replay(spark, sf001):
    from tidepool.plans import telemetry

    rows = _rows(sf001, "environment_readings")
    batches: dict = {}
    for r in rows:
        batches.setdefault(r["fetched_at"], []).append(r)
    stored: dict = {}
    cursor = None
    for fetched in sorted(batches):
        keep: dict = {}
        for r in batches[fetched]:
            at = r["read_at"]
            if cursor is not None and at < cursor:
                continue
            if at in stored:
                continue
            rank = (r["site"] is not None, r["site"] or "", r["water_temperature"] is not None,
                    r["water_temperature"] or 0.0, r["water_level"] is not None, r["water_level"] or 0.0,
                    r["conductivity"] is not None, r["conductivity"] or 0.0)
            if at not in keep or rank < keep[at][0]:
                keep[at] = (rank, r)
        for at, (_, r) in keep.items():
            stored[at] = r
        if stored:
            cursor = max(stored)
    want = sorted((r["site"], r["read_at"].replace(tzinfo=None), r["fetched_at"].replace(tzinfo=None))
                  for r in stored.values())
    got = sorted((r.site, r.read_at, r.fetched_at)
                 for r in telemetry.sync_environment_incremental_job(spark, sf001).collect())
    assert got == want


def test_reader_voltage_equals_batch_replay(spark, sf001):
    from tidepool.plans import telemetry

    batches: dict = {}
    for r in _rows(sf001, "reader_voltage"):
        batches.setdefault(r["fetched_at"], []).append(r)
    stored: dict = {}
    for fetched in sorted(batches):
        winners: dict = {}
        for r in batches[fetched]:
            key = (r["site"], r["read_at"])
            rank = (r["voltage"] is not None, r["voltage"] or 0.0, r["temperature"] is not None,
                    r["temperature"] or 0.0, r["reader"] is not None, r["reader"] or "")
            if key not in winners or rank > winners[key][0]:
                winners[key] = (rank, r)
        for key, (_, r) in winners.items():
            stored[key] = r
    want = sorted((r["site"], r["read_at"].replace(tzinfo=None), r["voltage"], r["fetched_at"].replace(tzinfo=None))
                  for r in stored.values())
    got = sorted((r.site, r.read_at, r.voltage, r.fetched_at)
                 for r in telemetry.sync_reader_voltage_job(spark, sf001).collect())
    assert got == want


def test_vector_collections_equal_python(spark, sf001):
    datasets = {r["id"]: r for r in _rows(sf001, "catalog_datasets")}
    want = {}
    for r in _rows(sf001, "catalog_resources"):
        if r["kind"] != "tabular" or r["extent"] is None or r["dataset_id"] not in datasets:
            continue
        d = datasets[r["dataset_id"]]
        try:
            fields = json.loads(r["metadata"]).get("fields") if r["metadata"] else None
        except ValueError:
            fields = None
        first = fields[0].get("name") if isinstance(fields, list) and fields and isinstance(fields[0], dict) else None
        title = None if d["title"] is None or r["title"] is None else f"{d['title']} - {r['title']}"
        want[r["id"]] = (f"{r['dataset_id']}__{r['id']}", title, first or "fid", r["uri"])
    got = {r.resource_id: (r.collection_id, r.title, r.id_field, r.uri)
           for r in catalog.vector_collections_job(spark, sf001).collect()}
    assert got == want


def test_raster_collections_equal_python(spark, sf001):
    datasets = {r["id"]: r for r in _rows(sf001, "catalog_datasets")}

    def sections(meta):
        try:
            doc = json.loads(meta) if meta else None
        except ValueError:
            doc = None
        doc = doc if isinstance(doc, dict) else {}
        descs = [d for d in doc.get("descriptions") or [] if isinstance(d, dict)]
        en = [d.get("description") for d in descs
              if d.get("lang") == "en" and d.get("descriptionType") == "Abstract" and d.get("description") is not None]
        keywords = []
        for s in doc.get("subjects") or []:
            if isinstance(s, dict) and s.get("subject") is not None and s["subject"] not in keywords:
                keywords.append(s["subject"])
        return ("\n".join(en) if en else None), keywords

    want = {}
    for r in _rows(sf001, "catalog_resources"):
        if r["kind"] != "raster" or r["extent"] is None or r["dataset_id"] not in datasets:
            continue
        d = datasets[r["dataset_id"]]
        abstract, keywords = sections(d["metadata"])
        title = None if d["title"] is None or r["title"] is None else f"{d['title']} - {r['title']}"
        want[r["id"]] = (title, keywords, abstract if abstract is not None else r["description"], r["uri"])
    got = {r.resource_id: (r.title, r.keywords, r.description, r.uri)
           for r in catalog.raster_collections_job(spark, sf001).collect()}
    assert got == want
