"""Aligned tokens against a plain comparison of all byte ranges, with the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidepool.llm.token_alignment import (
    FIRST_FILE, SECOND_FILE, PieceTokenizer, align_tokens, alignment_summary, count_pairs, merge_in_lockstep,
)


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def _texts():
    # Made-up texts: words of both vocabularies, odd white space, special tokens as text, characters outside both.
    rng = random.Random(8)
    parts = ["harbour", "The", " ", "  ", "\n", "\t", "<|endoftext|>", "<s>", "né", "日本語", "\U0001f41f", "'ll", "2024", "!!", "\x00", "ﬁ", "antidisestablishment", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(120)]
    return texts + [None, "", " ", "a▁b", "tides " * 20000, "a" * 3000, texts[0], texts[0]]


def _expected(folder):
    first = Tokenizer.from_file(os.path.join(folder, FIRST_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND_FILE))
    spelling = PieceTokenizer(os.path.join(folder, SECOND_FILE)).spelling
    out, links = [], []
    for text in _texts():
        data = f" {text}".encode()
        encoded = first.encode(f" {text}", add_special_tokens=False)
        a, b = encoded.ids, second.encode(text or "")
        if not text or b"".join(spelling[i] for i in b) != data:
            out.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        # Byte-level tokens have one character for each byte.
        ends = [np.cumsum([len(t) for t in encoded.tokens]), np.cumsum([len(spelling[i]) for i in b])]
        a_at, b_at = ([next_at - size for next_at, size in zip(e, np.diff(e, prepend=0))] for e in ends)
        found, low = [], 0
        for i, start in enumerate(a_at):
            while ends[1][low] <= start:
                low += 1
            j = low
            while j < len(b) and b_at[j] < ends[0][i]:
                found.append((a[i], b[j]))
                j += 1
        cuts = sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
        sides = [np.split(np.array(ids), np.searchsorted(e, cuts[:-1], "right")) for ids, e in zip((a, b), ends)]
        groups = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in zip(*sides))
        out.append((len(a), len(b), len(cuts), len(found), hashlib.sha256(groups.encode()).hexdigest()))
        links.append(found)
    count = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(*row, sum(count[p] == most[p[1]] for p in found), sum(count[p] for p in found)) for row, found in zip(out, links)]


@pytest.mark.parametrize("common_pairs", [1 << 20, 20, 0])
def test_equals_comparing_all_byte_ranges(spark, folder, common_pairs):
    docs = spark.createDataFrame([(i, t, "x", 1, [2]) for i, t in enumerate(_texts())],
                                 "doc_id long, text string, row string, n int, a_ids array<int>")
    aligned = align_tokens(docs, os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE)).cache()
    got = alignment_summary(aligned, count_pairs(aligned), common_pairs).orderBy("id").collect()
    want = _expected(folder)
    assert [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"], r["n_best"], r["count_sum"]) for r in got] == want
    assert sum(w[0] > 0 for w in want) > 100


def test_no_rows(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_tokens(docs, os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE))
    assert alignment_summary(aligned, count_pairs(aligned)).count() == 0


def test_lockstep_on_random_ends():
    rng = np.random.default_rng(4)
    for length in (1, 5, 3000, 40000):
        a, b = (np.unique(np.append(rng.integers(1, length + 1, length // 3), length)) for _ in range(2))
        a_at = b_at = 0
        want = []
        while a_at < len(a):
            want.append((a[a_at] <= b[b_at]) + 2 * (b[b_at] <= a[a_at]))
            a_at, b_at = a_at + (want[-1] & 1), b_at + (want[-1] >> 1)
        assert merge_in_lockstep(a, b, np.array([0])).tolist() == want
