"""SimHash fingerprints and components against literal versions."""

import random

import numpy as np
import xxhash

from tidepool.llm.simhash_dedup import gray_rank, near_duplicate_components, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 4, 50, 300, 1200):
        text = " ".join(rng.choices(["Aé", "b", "C", "dd\t", "e\n"], k=n))
        assert simhash(text) % 2**64 == plain_simhash(text)
    codes = np.arange(16, dtype=np.uint64)
    assert (gray_rank(codes ^ (codes >> np.uint64(1))) == codes).all()


def test_components_match_brute_force(spark):
    rng = random.Random(4)
    base = [rng.choices("abcdefghijklmnop", k=400) for _ in range(25)]
    rows = []
    for i in range(300):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(400)] = "changed"
        rows.append((i * 8 % 301, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1002, " \n")]
    codes = {}
    for i, t in rows:
        codes[i] = plain_simhash(t)
    parent = {i: i for i in codes}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in codes:
        for b in codes:
            if a < b and (codes[a] ^ codes[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert all(r["fingerprint"] == f"{codes[r['doc_id']]:016x}" and r["component_id"] == root(r["doc_id"]) for r in got)
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_without_id_leave_others_alone(spark):
    rows = [(7, "one two three"), (None, "one two three"), (9, "a quite different text"), (None, "and one more of these"), (None, "and one more of these")]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == [(7, 7), (9, 9), (None, 7), (None, None), (None, None)]
    named = near_duplicate_components(spark.createDataFrame([("b", "x y z"), ("a", "x y z"), ("c", "")], "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in named) == [("a", "a"), ("b", "a"), ("c", "c")]
