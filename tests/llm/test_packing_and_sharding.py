"""Packing as an exact round trip, and shards with their balance."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidepool.llm.packing import TOKENIZER_FILE, WordEncoder, pack_documents, packing_plan
from tidepool.llm.sharding import difference, shard_documents


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


TEXTS = ["Hello, World!! it's 2024 <|endoftext|> ok", "ΣΑΣ ΟΔΟΣ. İstanbul", "word... a.b, c***", None, "", "日本語 テキスト", "long text " * 3000]


def test_word_encoder_equals_tokenizer(tokenizer_path):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path), WordEncoder(tokenizer_path)
    for text, raw in zip(TEXTS, encoder.encode(TEXTS)):
        assert np.frombuffer(raw, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_control_characters_and_combining_marks_keep_their_ids(tokenizer_path):
    # Made up for the test: separators as in text taken from PDF files, and letters with marks of their own.
    texts = [f"left{c}right {c} end" for c in "\x1c\x1d\x1e\x1f\x85\u00a0\u2028"]
    texts += [f"Word {c}{chr(m)}x Σ{chr(m)} end" for c in "HTWYJIaé" for m in range(0x300, 0x370)]
    texts += [t.replace("Σ", "S") for t in texts] + ["हिन्दी क़लम", "Tiếng Việt", "\u212b \u2126"]
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path), WordEncoder(tokenizer_path)
    for text, raw in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(raw, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_word_is_encoded_once_whatever_marks_follow_it(tokenizer_path):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path), WordEncoder(tokenizer_path)
    texts = ["Fish fish, fish. FISH!", "fish!? 3.5% (fish), a,b don't. it's;", "x\u0323, \u00b2. _. \u4e09: ..fish.. ,fish"]
    ids = [np.frombuffer(raw, "<u4").tolist() for raw in encoder.encode(texts[:1])]
    assert set(encoder.ids) == {"fish", ",", ".", "!"}
    ids += [np.frombuffer(raw, "<u4").tolist() for raw in encoder.encode(texts[1:])]
    assert ids == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_packing_round_trip(spark, tokenizer_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length string")
    rows = pack_documents(docs, tokenizer_path, sequence_tokens=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS * 3):
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(docs.limit(0), tokenizer_path).count() == 0


def test_packing_plan_places_every_length_once():
    histogram = {n: random.Random(n).randint(1, 40) for n in range(1, 100)}
    placed = defaultdict(int)
    for length, rank, count, _, _ in sorted(packing_plan(histogram, 100)):
        assert rank == placed[length]
        placed[length] += count
    assert placed == histogram


def test_differencing_keeps_totals():
    sizes = np.zeros((200, 4), dtype=np.int64)
    sizes[:, -1] = np.random.default_rng(1).integers(1, 1000, 200)
    shard_of, totals = difference(sizes)
    again = np.bincount(shard_of[:, -1], weights=sizes[:, -1], minlength=4)
    assert (again == totals).all() and np.ptp(totals) <= 5


def test_shards(spark):
    rng = random.Random(5)
    rows = [(i, "x" * rng.randint(0, 300)) for i in range(900)] + [(5000, None), (5001, ""), (5002, "é"), (5002, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = shard_documents(docs).collect()
    assert len(got) == len(rows)
    by_text, slots, size = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in got:
        by_text[r["text_crc32"], r["size"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 1000
    assert shard_documents(docs.limit(0)).count() == 0
