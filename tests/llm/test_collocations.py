"""Collocations against a version that counts every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidepool.llm.collocations import mine_collocations, parse

LOWER = {c: c + 32 for c in range(65, 91)}


def _pieces(text):
    for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
        yield [w for w in re.split("[ \t]+", piece) if w]


def _expected(rows, min_count, top, most=4):
    count, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in _pieces(text):
            words[lang or "und"] += len(piece)
            for size in range(1, most + 1):
                count[lang or "und"].update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, f in count.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        scored = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: common word pairs, fixed passages, long runs without punctuation, letters outside ASCII.
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ærlig", "été", "İ", "a b", "\x1c"]
    passage = " ".join(rng.choices(vocabulary, k=90))
    out = []
    for i in range(300):
        words = rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 60))
        for _ in range(3):
            words.insert(rng.randint(0, len(words)), rng.choice(["New York", "in  spite\tof", "as well as, of course", "one two three four five"]))
        text = " ".join(w + rng.choice(["", "", "", "", ".", ",\n", " \t"]) for w in words)
        out.append((i, text + (" " + passage if i % 4 == 0 else ""), rng.choice(["en", "en", "no", None, "und"])))
    return out + [(None, None, "en"), (900, "", None), (901, " ,. \n", "xx"), (1, out[1][1], "en"), (1, out[1][1], "en"), (902, "the end " * 30000, "en")]


@pytest.mark.parametrize("top", [2000, 15])
def test_equals_counting_every_phrase(spark, rows, top):
    docs = spark.createDataFrame([(*r, "x", 1, True) for r in rows], "doc_id long, text string, lang string, chunk string, copies int, closed boolean")
    got = sorted(tuple(r) for r in mine_collocations(docs, top=top, min_count=8).collect())
    assert got == _expected(rows, 8, top) and len(got) > 20
    assert mine_collocations(docs.limit(0)).count() == 0


def test_chunks_overlap_by_their_window_and_cover_each_piece(rows):
    for _, text, _ in rows:
        got, piece = [], []
        for chunk, closed in zip(*parse((text or "").encode(), 3, 4)):
            words = chunk.decode().split(" ")
            piece += words if closed else words[:-3]
            if closed:
                got.append(piece)
                piece = []
        assert not piece and got == [p for p in _pieces(text) if p]
