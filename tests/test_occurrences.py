"""Families and species of occurrences against a walk up the parents, one step at a time."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tidepool.operators.occurrences import nearest_of_rank, occurrence_families, species_occurrence_cube

TAXA = "taxon_id bigint, parent_id bigint, canonical_name string, scientific_name string, taxon_rank string, status string, kingdom string"


def _taxa():
    # Made-up backbone: a deep chain, random trees, two loops, a taxon that is its own parent, an unknown parent.
    rng, rows = random.Random(4), {}
    for i in range(1, 301):
        rows[i] = (i - 1 if i > 1 else None, "FAMILY" if i == 3 else "GENUS")
    for i in range(400, 700):
        rows[i] = (rng.choice([None, *range(400, i)]) if i > 400 else None, rng.choice(["FAMILY", "SPECIES", "GENUS", "family", None]))
    rows |= {800: (801, "GENUS"), 801: (802, "SPECIES"), 802: (800, "GENUS"), 803: (800, "GENUS"), 804: (804, "GENUS"), 805: (99999, "GENUS")}
    return [(i, up, None if i % 10 == 0 else f"name {i % 7}", "x", rank, "ACCEPTED", None) for i, (up, rank) in rows.items()]


def _walk(taxa, rank):
    up, ranks = {t[0]: t[1] for t in taxa}, {t[0]: t[4] for t in taxa}
    found = {}
    for taxon in up:
        at, seen = taxon, set()
        while at in up and at not in seen and ranks[at] != rank:
            seen.add(at)
            at = up[at]
        found[taxon] = at if ranks.get(at) == rank else None
    return found


@pytest.mark.parametrize("rank", ["FAMILY", "SPECIES", "ORDER"])
def test_nearest_of_rank(spark, rank):
    got = {r["taxon_id"]: r["found"] for r in nearest_of_rank(spark.createDataFrame(_taxa(), TAXA), rank).collect()}
    assert got == _walk(_taxa(), rank)


def test_families_and_species(spark):
    rng, taxa = random.Random(9), _taxa()
    rows = []
    for _ in range(900):
        fields = {"taxonID": rng.choice(["", None, "12345", "x", *[str(t[0]) for t in taxa]]), "eventDate": rng.choice(["2024-05-01", "24", "", None]),
                  "decimalLatitude": rng.choice(["60.1", "-0.1", "", None]), "decimalLongitude": rng.choice(["10", "9.99", ""])}
        rows.append((rng.choice("ab"), fields))
    occurrences, backbone = spark.createDataFrame(rows, "archive string, fields map<string,string>"), spark.createDataFrame(taxa, TAXA)
    names = {t[0]: t[2] for t in taxa}

    def place(fields, found):
        taxon = fields["taxonID"] or ""
        return found.get(int(taxon)) if taxon.isdigit() else None
    found, want = _walk(taxa, "FAMILY"), defaultdict(list)
    for archive, fields in rows:
        want[archive, place(fields, found)].append(fields["taxonID"] or "")
    got = {(r.name, r.family_id): (r.family, r.n_occurrences, r.n_taxa) for r in occurrence_families(occurrences, backbone).collect()}
    assert got == {k: (names.get(k[1]), len(v), len(set(v) - {""})) for k, v in want.items()}

    found, want = _walk(taxa, "SPECIES"), defaultdict(list)
    for archive, fields in rows:
        cell = (None, None)
        if fields["decimalLatitude"] and fields["decimalLongitude"]:
            cell = tuple(float(fields[c]) // 0.25 * 0.25 for c in ("decimalLongitude", "decimalLatitude"))
        year = 2024 if (fields["eventDate"] or "").startswith("2024") else None
        want[(place(fields, found), year, *cell)].append(archive)
    got = {(r.species_id, r.year, r.west, r.south): (r.species, r.n_occurrences, r.n_archives)
           for r in species_occurrence_cube(occurrences, backbone).collect()}
    assert got == {k: (names.get(k[0]), len(v), len(set(v))) for k, v in want.items()}
