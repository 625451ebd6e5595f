"""Budgets by weight against a step-by-step version, and exact cuts of every source."""

import re
from collections import defaultdict

import pytest

from tidepool.llm.mixing import mix_sources, mixed_texts

SPACE = " \t\n\x0b\x0c\r"


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Give each open source its share and close the full ones until none is above its most."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target = share * sum(sizes.values()), {}
    while len(target) < len(names):
        unit = left / sum(weight[s] for s in names if s not in target)
        full = [s for s in names if s not in target and weight[s] * unit > most * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in names if s not in target}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
    return target


def _rows():
    # Made-up rows: a source with most words, small ones, one without words, and letters outside ASCII.
    rows = [(i, "word " * (i % 40) + " x\tend", "web") for i in range(400)]
    rows += [(1000 + i, f"a{i} b\nc\x0bd" * (i % 7), s) for i in range(90) for s in ("Ørsted", "z", None, "\U0001f41f", "￮")]
    return rows + [(5000, None, "empty"), (5001, "", "empty"), (None, "one two", "web"), (None, None, None),
                   (7, "same words here", "z"), (7, "same words here", "z"), (9000, "long text " * 20000, "books")]


@pytest.fixture(scope="module")
def mix(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in _rows()], "doc_id long, text string, source string, size int, range string")
    return mix_sources(docs).cache()


def test_budgets_and_cuts(mix):
    got = mix.collect()
    assert len(got) == len(_rows())
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == len(re.findall(f"[^{SPACE}]+", r["text"] or ""))
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    want = _targets(sizes)
    assert target == pytest.approx(want)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
    for source, words in taken.items():
        assert abs(words - want[source]) <= 2  # rounding, and one more for repeated rows at a cut


def test_texts_hold_the_words_taken(mix):
    words = defaultdict(int)
    for r in mixed_texts(mix).collect():
        words[r["source"]] += len(re.findall(f"[^{SPACE}]+", r["text"]))
    taken = defaultdict(int)
    for r in mix.where("taken > 0").collect():
        taken[r["source"]] += r["taken"]
    assert words == taken


def test_mix_does_not_depend_on_the_order_of_rows(spark, mix):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, source string")
    again = mix_sources(docs.repartition(7))
    columns = ["id", "source", "size", "taken"]
    assert mix.select(columns).exceptAll(again.select(columns)).count() == 0


def test_tables_without_words(spark):
    empty = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [(r["target"], r["taken"]) for r in mix_sources(empty).collect()] == [(0.0, 0)] * 2
    assert mix_sources(empty.limit(0)).count() == 0
