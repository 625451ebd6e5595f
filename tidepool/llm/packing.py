"""Packing of tokenized documents into training sequences of fixed length.

Each document is tokenized once and cut into full sequences and a remainder.
The remainders are packed by shortest-pack-first over their length histogram:
lengths are placed longest first, each into the packs that are shortest so
far, and only counts of packing patterns are kept.  The histogram has one entry
per possible length, so the plan is small whatever the size of the corpus.
Documents get their places by their rank among the remainders of equal length.

Null and empty texts hold only the end-of-document id.  Documents are numbered
as rows, so repeated ids are packed as separate documents.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tidepool.llm.numbering import LocalRanks, global_ranks
from tidepool.session import materialize, ship_code

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 500_000
# A mark after a letter or digit, which the tokenizer encodes apart from the word before it.
MARK = re.compile(r"[.,!?;:*%$&#](?<=[^\W_].)")
# A special token, which is matched before lower-casing, or characters that only Python takes for white space.
NOT_BY_WORD = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")


class WordEncoder:
    """Token ids of texts, for BPE tokenizers that lower-case and drop white space.

    Such a tokenizer encodes every white-space separated word by itself, so the
    ids of each distinct word are computed once and kept, up to a bound.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.ids: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.ids.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(words, encoded))

    def _learn(self, words: set[str]) -> None:
        """Encode new words; plain words go through the tokenizer as one text."""
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        plain = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        if others:
            self._encode(others)
        for at in range(0, len(plain), 2000):
            part = plain[at:at + 2000]
            ids = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids
            ids = np.array(ids, dtype="<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(part):
                self._encode(part)
                continue
            raw, start = ids.tobytes(), 0
            for word, end in zip(part, (4 * ends).tolist()):
                self.ids[word] = raw[start:end]
                start = end

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        for at in range(0, len(texts), 100):
            group: list[list[str] | str] = []
            for text in texts[at:at + 100]:
                text = text or ""
                # A capital sigma or dotted I is lower-cased differently by the tokenizer.
                low = text if "Σ" in text or "İ" in text else text.lower()
                # The tokenizer composes characters before it lower-cases them, which can give other ones.
                composed = unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", low)
                group.append(MARK.sub(r" \g<0>", low).split() if composed and not any(map(text.__contains__, NOT_BY_WORD)) else text)
            words = set().union(*(item for item in group if isinstance(item, list)))
            new = words.difference(self.ids)
            if new:
                self._learn(new if len(self.ids) <= CACHED_WORDS else words)
            for item in group:
                if isinstance(item, str):
                    ids = self.tokenizer.encode(item, add_special_tokens=False).ids
                    yield np.array(ids, dtype="<u4").tobytes()
                else:
                    yield b"".join(map(self.ids.__getitem__, item))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps the words of its earlier tasks."""
    return WordEncoder(path)


def packing_plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first over a length histogram.

    Returns rows (length, first_rank, count, first_sequence, offset): the
    pieces of that length with ranks first_rank and up go to the sequences from
    first_sequence on, at that offset.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by tokens used
    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        for used in sorted(u for u in open_packs if u + length <= capacity):
            while left and open_packs[used]:
                count, pattern = open_packs[used].pop()
                taken = min(left, count)
                if taken < count:
                    open_packs[used].append((count - taken, pattern))
                placed.append((used + length, taken, (*pattern, length)))
                left -= taken
            if not open_packs[used]:
                del open_packs[used]
            if not left:
                break
        if left:
            per_pack = capacity // length
            full, rest = divmod(left, per_pack)
            if full:
                placed.append((per_pack * length, full, (length,) * per_pack))
            if rest:
                placed.append((rest * length, 1, (length,) * rest))
        for used, count, pattern in placed:
            open_packs[used].append((count, pattern))
    rows, next_rank, sequence = [], defaultdict(int), 0
    for used in sorted(open_packs, reverse=True):
        for count, pattern in open_packs[used]:
            offset = 0
            for length in pattern:
                rows.append((length, next_rank[length], count, sequence, offset))
                next_rank[length] += count
                offset += length
            sequence += count
    return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of a document with its place in a sequence."""
    ship_code(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, ranks, task = word_encoder(tokenizer_path), LocalRanks(sequence_tokens + 1), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc, raw in zip(batch["id"], encoder.encode(batch["text"].tolist())):
                raw += end
                total = len(raw) // 4
                for start in range(0, total, sequence_tokens):
                    part = raw[4 * start:4 * (start + sequence_tokens)]
                    rows.append((doc, start, len(part) // 4, zlib.crc32(part), total))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.assign(task=task, local_rank=ranks.number(out["length"].to_numpy(np.int64)))

    id_type = docs.schema[id_col].dataType.simpleString()
    cut = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        pieces, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, task int, local_rank long"),
        "token-pieces")
    # At most one count for each length up to the sequence length.
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    full = histogram.pop(sequence_tokens, 0)
    rows = [(sequence_tokens, 0, full, 0, 0)] + [
        (length, rank, count, sequence + full, offset)
        for length, rank, count, sequence, offset in packing_plan(histogram, sequence_tokens)]
    plan = np.array(sorted(rows), dtype=np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        # Ranks stay below 2**50, so one number orders the plan by length and rank.
        row = np.searchsorted(plan[:, 0] * 2**50 + plan[:, 1], length * 2**50 + rank, "right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 3] + rank - plan[row, 1], "offset": plan[row, 4]})

    placed = global_ranks(cut, ["length"], "rank").withColumn("place", place("length", "rank"))
    return placed.select(F.col("doc_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                         "place.sequence_id", "place.offset")


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences with the tokenizer below TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
