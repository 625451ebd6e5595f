"""Collocations of a corpus, counted over a prefix-free parse.

Texts are split into pieces at punctuation, and pieces into overlapping chunks:
a window of words whose hash is a trigger closes a chunk and opens the next one.
Equal passages are thus cut alike, and each distinct chunk is kept once with the
number of its occurrences.  Phrases are counted inside the distinct chunks,
weighted by these numbers.  A phrase that starts in the closing window belongs
to the next chunk, so phrases in overlaps count once.

A phrase can only be frequent if the words and word pairs inside it are.  These
are first counted by hash, the hashes of frequent ones are kept in bitmaps of
fixed size, and phrases that fail them are left out.  Hashes that collide only
let through more phrases than needed; all counts are of the phrases themselves.

A null text has no words and a null group counts as ``und``.  Repeated rows
count every time, and texts of any length are read whole.  An empty table gives
no phrases.  Other columns are not read and may have any name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.llm.textarrays import joined_batches, row_blocks
from tidepool.session import materialize, ship_code

MIN_COUNT = 30
MOST_WORDS = 4
TOP = 2000
SCORE_SCALE = 2_000_000
COVERED_PERCENT = 80
CHUNK_WORDS = 16  # one window in so many is a trigger
FILTER_BITS = 1 << 26
TEXT_BLOCK = 1 << 22
CHUNK_BLOCK = 1 << 23  # the larger, the more equal phrases are counted together
SALTS = 64

# ASCII letters in lower case, marks and line breaks that end a piece as line breaks, tabs as blanks.
NORMAL = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
PIECE_END, BLANKS = re.compile(rb" *\n[ \n]*"), re.compile(rb"  +")
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def find_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, where single blanks or line breaks follow each one."""
    text = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero((text == 32) | (text == 10))
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(text)) - np.repeat(starts, ends - starts + 1)
    hashes = np.add.reduceat(text * POWERS[place % 64], starts) - text[ends] * POWERS[(ends - starts) % 64]
    return starts, ends, hashes ^ (hashes >> np.uint64(31))


def parse(text: bytes, overlap: int, chunk_words: int = CHUNK_WORDS) -> tuple[list[bytes], np.ndarray]:
    """The chunks of a text (words joined by blanks), and whether each one closes its piece."""
    clean = BLANKS.sub(b" ", PIECE_END.sub(b"\n", text.translate(NORMAL))).strip(b" \n")
    if not clean:
        return [], np.empty(0, bool)
    clean += b"\n"
    starts, ends, words = find_words(clean)
    closes_piece = np.frombuffer(clean, np.uint8)[ends] == 10
    opens = np.append(True, closes_piece[:-1])
    windows = max(len(words) - overlap + 1, 0)
    hashes = sum((words[i:i + windows] * POWERS[i] for i in range(overlap)), np.zeros(windows, np.uint64))
    trigger = (hashes >> np.uint64(33)) % np.uint64(chunk_words) == 0
    for i in range(overlap - 1):
        trigger &= ~closes_piece[i:i + windows]
    opens[:windows] |= trigger
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(words)) - 1
    closed = closes_piece[last]
    last = last + np.where(closed, 0, overlap)
    return [clean[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())], closed


def chunk_dictionary(docs: DataFrame, most_words: int = MOST_WORDS, text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """Distinct chunks (group, chunk, closed, copies) of all texts."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches, "text", TEXT_BLOCK):
            texts = defaultdict(list)
            for group, text in zip(rows["group"].to_pylist(), rows["text"].to_pylist()):
                texts[group].append(text)
            for group, held in texts.items():
                found, closed = parse("\n".join(held).encode(), most_words - 1)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array([group] * len(found)), pa.array(found, pa.string()), pa.array(closed)],
                                                     ["group", "chunk", "closed"])
    texts = docs.select(F.coalesce(F.col(group_col), F.lit("und")).alias("group"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    found = texts.mapInArrow(chunks, "group string, chunk string, closed boolean")
    return found.groupBy("group", "chunk", "closed").agg(F.count(F.lit(1)).alias("copies"))


class HashFilter:
    """A bitmap of fixed size over the hashes of possibly frequent phrases."""

    def __init__(self, hashes: DataFrame, bits: int = FILTER_BITS):
        self.map = np.zeros(bits // 8, np.uint8)
        bit = F.pmod("hash", F.lit(bits)) + 1
        placed = hashes.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
        # One row of 4 KB for each 32,768 bits, whatever the number of phrases.
        for row in placed.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("map")).toLocalIterator():
            self.map[4096 * (row["bucket"] - 1):4096 * row["bucket"]] = np.frombuffer(row["map"], np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes % (8 * len(self.map))
        return (self.map[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


class ChunkWords:
    """The words of some distinct chunks, and the phrases between them."""

    def __init__(self, chunks: pa.RecordBatch, overlap: int):
        self.text = "\n".join(chunks["chunk"].to_pylist()) + "\n"
        data = self.text.encode()
        _, ends, hashes = find_words(data)
        last = np.flatnonzero(np.frombuffer(data, np.uint8)[ends] == 10)
        sizes = np.diff(last, prepend=-1)
        group = chunks["group"].dictionary_encode()
        self.groups, codes = group.dictionary, group.indices.to_numpy()
        salts = np.array([xxhash.xxh64_intdigest(name) for name in self.groups.to_pylist()], np.uint64)
        self.group = np.repeat(codes, sizes)
        self.hashes = hashes * (salts[self.group] | np.uint64(1))
        self.left = np.repeat(last + 1, sizes) - np.arange(len(ends))  # words from each one to the end of its chunk
        self.copies = np.repeat(chunks["copies"].to_numpy(), sizes)
        self.counted = np.repeat(chunks["closed"].to_numpy(zero_copy_only=False), sizes) | (self.left > overlap)

    def phrase_hashes(self, size: int) -> np.ndarray:
        """The hash of the phrase of one or two words from each word on."""
        hashes = self.hashes if size == 1 else self.hashes * POWERS[1] + np.append(self.hashes[1:], np.uint64(0))
        return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)

    def possible(self, filters: Sequence[HashFilter], size: int) -> np.ndarray:
        """Counted places where all single words and pairs inside a phrase of ``size`` words pass their filters."""
        at = np.flatnonzero(self.counted & (self.left >= size))
        for inner, known in enumerate(filters[:size], 1):
            passing = known.holds(self.phrase_hashes(inner))
            for i in range(size - inner + 1):
                at = at[passing[at + i]]
        return at


def _totals(keys: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place of each distinct key, the number of the key at each place, and the exact sum of its copies."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=keys[order[:1]]) != 0
    new[:1] = True
    first, number = np.flatnonzero(new), np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[first], number, np.add.reduceat(copies[order], first) if len(keys) else copies[order]


def possible_hashes(dictionary: DataFrame, size: int, filters: Sequence[HashFilter], most_words: int, min_count: int) -> DataFrame:
    """Hashes that phrases of ``size`` words share at least ``min_count`` times, those of all frequent ones among them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in joined_batches(batches, "chunk", CHUNK_BLOCK):
            held = ChunkWords(rows, most_words - 1)
            at = held.possible(filters, size)
            hashes = held.phrase_hashes(size)[at]
            first, _, n = _totals(hashes, held.copies[at])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first]), pa.array(n)], ["hash", "n"])
    found = dictionary.mapInArrow(count, "hash long, n long")
    return found.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_phrases(dictionary: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases (group, words, phrase, n) of up to ``most_words`` words that occur ``min_count`` times or more in their group."""
    filters: list[HashFilter] = []
    for size in (1, 2):
        filters.append(HashFilter(possible_hashes(dictionary, size, tuple(filters), most_words, min_count)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in joined_batches(batches, "chunk", CHUNK_BLOCK):
            held = ChunkWords(rows, most_words - 1)
            words = held.text.replace("\n", " ").split(" ")
            codes, distinct = pd.factorize(np.array(words[:-1], dtype=object))
            places = held.group.astype(np.int64)
            for size in range(1, most_words + 1):
                at = held.possible(filters, size)
                # Number the phrases from those that are one word shorter, so that no number grows too large.
                keys = places[at] * len(distinct) + codes[at + size - 1]
                first, number, n = _totals(keys, held.copies[at])
                phrases = [" ".join(words[p:p + size]) for p in at[first].tolist()]
                groups = held.groups.take(pa.array(held.group[at[first]]))
                yield pa.RecordBatch.from_arrays([groups, pa.array([size] * len(phrases), pa.int32()), pa.array(phrases, pa.string()), pa.array(n)],
                                                 ["group", "words", "phrase", "n"])
                places[at] = number
    found = dictionary.mapInArrow(count, "group string, words int, phrase string, n long")
    return materialize(found.groupBy("group", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "frequent-phrases")


def _exact(column: str):
    return F.col(column).cast("decimal(20,0)")


def score_collocations(phrases: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Scores of all phrases of two words and more (group, phrase, a, l, r, score), from rows (group, words, phrase, n).

    A phrase scores ``a / (l + r)``, scaled, by its count and the counts of its
    two parts, where it is cut so that the score is lowest.  Phrases that mostly
    occur inside one longer phrase are left out.
    """
    several = phrases.where("words > 1").withColumnRenamed("n", "a")
    split = several.withColumn("part", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "group", "phrase", "a", "part", F.expr("substring_index(phrase, ' ', part)").alias("head"),
        F.expr("substring_index(phrase, ' ', part - words)").alias("tail"))
    counts = phrases.select("group", F.col("phrase").alias("head"), F.col("n").alias("l"))
    both = split.join(counts, ["group", "head"]).join(
        counts.withColumnsRenamed({"head": "tail", "l": "r"}), ["group", "tail"])
    score = F.expr(f"CAST({SCORE_SCALE} AS DECIMAL(18, 0)) * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = both.withColumn("score", score).groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "part", "l", "r")).alias("cut"))
    inner = several.where("words > 2").withColumn("word", F.split("phrase", " ")).select(
        "group", F.col("a").alias("outer"), F.explode(F.expr("""flatten(transform(sequence(2, words - 1), size ->
            transform(sequence(1, words - size + 1), i -> array_join(slice(word, i, size), ' '))))""")).alias("phrase"))
    outer = inner.groupBy("group", "phrase").agg(F.max("outer").alias("outer"))
    covered = _exact("outer") * 100 >= _exact("a") * covered_percent
    return scored.join(outer, ["group", "phrase"], "left").where(F.col("outer").isNull() | ~covered).select(
        "group", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, top: int = TOP, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT,
                      covered_percent: int = COVERED_PERCENT, text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The best collocations of each group: group, rank, phrase, a, l, r, n (all words of the group) and score."""
    ship_code(docs.sparkSession)
    dictionary = materialize(chunk_dictionary(docs, most_words, text_col, group_col), "chunks")
    counted = F.length("chunk") - F.length(F.replace("chunk", F.lit(" "), F.lit(""))) + 1 - F.when(F.col("closed"), 0).otherwise(most_words - 1)
    totals = dictionary.groupBy("group").agg(F.sum(counted * F.col("copies")).alias("n"))
    scored = score_collocations(frequent_phrases(dictionary, most_words, min_count), covered_percent)
    # The best of each part first, so that no task sorts all phrases of a large group.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("group", "salt").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "group").select("group", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    found = mine_collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
