"""Genotype reshaping on small made-up workbook rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidepool.operators import genotypes as gt

IDS = ["sample", "row_no"]


def _wide(spark):
    # Made-up workbook rows: a blank allele, junk, a duplicate sample id and a skip column.
    rows = [("S1", 1, "A", "G", "T", None, "x"), ("S2", 2, "-", "N", "2", "C", None),
            ("S1", 3, "C", "C", None, None, "y")]
    return spark.createDataFrame(rows, "sample string, row_no int, g1_Allele1 string, g1_Allele2 string, "
                                       "g2_Allele1 string, g2_Allele2 string, skip_1 string")


def test_unpivot_drops_nulls_and_skip_columns(spark):
    long = gt.unpivot_calls(_wide(spark), IDS)
    assert long.where(F.col("column").startswith("skip_")).count() == 0
    assert long.count() == 9


def test_pair_fill_and_codes(spark):
    pairs = gt.encode_alleles(gt.pair_alleles(gt.unpivot_calls(_wide(spark), IDS), IDS))
    got = {(r.sample, r.row_no, r.gene): (r.allele1, r.allele2) for r in pairs.collect()}
    assert got[("S1", 1, "g1")] == (1, 3)
    assert got[("S1", 1, "g2")] == (4, 4)
    assert got[("S2", 2, "g1")] == (0, 0)
    assert got[("S2", 2, "g2")] == (2, 2)
    assert ("S1", 3, "g2") not in got


def test_pivot_undoes_unpivot(spark):
    wide = _wide(spark).drop("skip_1")
    pairs = gt.pair_alleles(gt.unpivot_calls(wide, IDS), IDS)
    back = gt.pivot_genotypes(pairs, IDS, ["g1", "g2"])
    rows = [tuple(r) for r in back.collect()]
    assert [r[1] for r in rows] == [1, 2, 3]
    assert rows[0] == ("S1", 1, "A", "G", "T", "T")
    assert rows[2] == ("S1", 3, "C", "C", None, None)


def test_call_pairs(spark):
    calls = spark.createDataFrame([("S1", "A:G"), ("S2", "No Call"), ("S3", "Invalid"), ("NTC", "A:A"),
                                   (None, "C:C")], "sample string, call string")
    got = {r.sample: (r.allele1, r.allele2) for r in gt.encode_call_pairs(calls).collect()}
    assert got == {"S1": (1, 3), "S2": (0, 0), "S3": (None, None)}


def test_sectioned_text_reader(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    # Made-up instrument export: two leading blocks, then the call block.
    text = ("Header\r\nRun,1\r\n\r\nSettings\nA,1\n\nCalls\nGenerated\n,,g1,g2\n"
            "P1,S1,A:G,No Call\nP2,S2,T:T,C:A\n")
    with open(os.path.join(folder, "run1.csv"), "w") as fh:
        fh.write(text)
    rows = gt.scan_sectioned_text(spark, os.path.join(folder, "*.csv")).collect()
    got = sorted((r.row_no, r.position, r.sample, r.marker, r.call) for r in rows)
    assert got == [(1, "P1", "S1", "g1", "A:G"), (1, "P1", "S1", "g2", "No Call"),
                   (2, "P2", "S2", "g1", "T:T"), (2, "P2", "S2", "g2", "C:A")]
