"""Line dedup against a literal search for windows that occur earlier."""

import random
import re

from tidepool.llm.line_dedup import MAX_UNITS, MIN_CHARS, MIN_LIST_CHARS, remove_repeated_lines

BORDER = re.compile(r"(?<=\n)(?!\Z)|(?<=[a-z][.!?] )(?!\Z)")


def expected(rows):
    """Remove every window whose content stands earlier, found without fingerprints."""
    units = {i: BORDER.split(t) for i, t in rows if t}

    def windows(parts):
        found = set()
        for at in range(len(parts)):
            for step in (1, -1):
                size = 0
                for n in range(MAX_UNITS):
                    if not 0 <= at + step * n < len(parts):
                        break
                    size += len(parts[at + step * n].strip()) + 1
                    if size >= MIN_CHARS:
                        found.add((min(at, at + step * n), n + 1))
                        break
                else:
                    if size >= MIN_LIST_CHARS:
                        found.add((min(at, at + step * n), n + 1))
        return sorted(found)

    first = {}
    for i in sorted(units):
        for at, n in windows(units[i]):
            first.setdefault(tuple(u.strip() for u in units[i][at:at + n]), (i, at))
    out = {}
    for i, parts in units.items():
        gone = set()
        for at, n in windows(parts):
            doc, place = first[tuple(u.strip() for u in parts[at:at + n])]
            if doc < i or (doc == i and at >= place + n):
                gone.update(range(at, at + n))
        out[i] = "".join(u for k, u in enumerate(parts) if k not in gone)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    sentence = lambda: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 9))) for _ in range(rng.randint(2, 14))) + "."
    passages = [[sentence() for _ in range(rng.randint(1, 8))] for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [sentence() for _ in range(rng.randint(0, 6))]
        for p in rng.sample(passages, rng.randint(0, 3)):
            parts[rng.randint(0, len(parts)):0] = p
        rows.append((i, "".join(s + rng.choice([" ", " ", "\n"]) for s in parts)))
    rows += [(500, rows[0][1]), (501, "a. " * 400), (502, "same line of text that is long enough. " * 30)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = expected(rows)
    assert {i: t for i, t in got.items() if t} == {i: t for i, t in want.items() if t}
    assert got[500] == "" or len(rows[0][1]) < MIN_CHARS


def test_repeated_list_of_short_lines(spark):
    lines = "".join(f"item {i:02d}\n" for i in range(30))
    rows = [(1, "A first text.\n" + lines + "Its end."), (2, "Another text.\n" + lines + "Another end.")]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Another text.\nAnother end."}


def test_passage_at_any_place_in_a_line(spark):
    passage = "This one sentence stands in many texts, at the end of some and before a line break in others, and it is long enough to be a passage."
    rows = [(1, f"The first text. {passage}"), (2, f"The second text.\n{passage}\nIts end."), (3, f"The third text. \t{passage}\r\nIts own end."),
            (4, f"The fourth text. {passage} More in the same line.")]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "The second text.\nIts end.", 3: "The third text. Its own end.", 4: "The fourth text. More in the same line."}


def test_odd_rows(spark):
    long = "one sentence that many texts hold and that is certainly long enough to count as a passage of its own, by far and without any doubt. "
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x"), (3, "another text with the same id. " + long, "y"), (4, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hashes string")
    got = sorted((r["doc_id"], r["text"] or "", r["removed_units"]) for r in remove_repeated_lines(docs).collect())
    assert len(got) == len(rows)
    assert (3, long, 0) in got and (4, "", 1) in got
    assert remove_repeated_lines(docs.limit(0)).count() == 0
