"""Benchmark passages: exact, edited, absent, and in odd texts."""

import random

from pyspark.sql import functions as F

from tidepool.llm import decontamination as dc


def edit_distance_inside(item, text):
    """Fewest edits that turn some part of ``text`` into ``item``, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_finds_every_passage_within_the_edit_budget():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 40)))) for i in range(40)]
    index = dc.BenchmarkIndex(items)
    for number, (item_id, text) in enumerate(items):
        chars = list(text)
        for _ in range(int(len(text) * rng.choice([0, 0.03, 0.06, 0.3]))):
            at = rng.randrange(len(chars))
            chars[at:at + 1] = rng.choice([[], ["z"], [chars[at], "z"]])
        page = " ".join(word() for _ in range(30)) + " " + "".join(chars) + " " + word()
        found = {index.ids[i]: edits for i, _, _, edits in index.find(page)}
        edits = edit_distance_inside(text, page)
        assert (item_id in found) == (edits <= index.edits[number])
        if item_id in found:
            assert found[item_id] == edits


def test_columns_spans_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(dc, "WINDOW_CHARS", 500)  # so that the long text spans many windows
    item = "What is the boiling point of the made-up liquid called blorptane at sea level?"
    rows = [(1, f"Intro.\n{item.upper()} End."), (2, None), (3, ""), (4, "nothing here"), (5, "pad words " * 700 + item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (9, item), (10, None), (11, "short")], "item_id long, text string")
    got = [tuple(r) for r in dc.contaminated_documents(docs, bench).orderBy("doc_id").collect()]
    assert got == [(1, 9, 7, 7 + len(item), 0), (5, 9, 7000, 7000 + len(item), 0)]
    assert dc.contaminated_documents(docs, bench.where(F.lit(False))).count() == 0


def test_layout_of_white_space_does_not_count_as_edits(spark):
    item = "def total(rows):\n    result = 0\n    for row in rows:\n        if row.valid:\n            result += row.amount\n\n    return result"
    text = f"  Task:\n\n\n{item}\n\n  Good luck."
    docs = spark.createDataFrame([(1, text), (2, text.replace(" ", "\u00a0\t")), (3, " ".join(text.split()))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r["doc_id"]: r for r in dc.contaminated_documents(docs, bench).collect()}
    assert sorted(got) == [1, 2, 3] and all(r["edits"] == 0 for r in got.values())
    assert text[got[1]["start"]:got[1]["end"]] == item
    assert text.replace(" ", "\u00a0\t")[got[2]["start"]:got[2]["end"]] == item.replace(" ", "\u00a0\t")
