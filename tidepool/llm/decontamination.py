"""Benchmark passages inside documents, found through the q-gram lemma.

A passage of n characters with at most e edits still shares n + 1 - q - q * e
character q-grams with its benchmark item, and their diagonals (position in the
document minus position in the item) differ by at most e.  So shared q-grams are
counted in diagonal bands of width 2e that overlap by half; only bands that
reach the bound are kept, and each is verified by a banded alignment.

Texts are compared lower-cased, with each run of white space as one blank, so
indented code and tables match whatever their layout; spans are reported in the
original text.  Null and empty texts match nothing.  Items shorter than q characters carry too little
evidence and are skipped.  Very long texts are searched in overlapping windows.
The benchmark is indexed in blocks of bounded size, whatever its total size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.session import ship_code

Q = 10
MAX_EDIT_RATE = 0.08
BLOCK_CHARS = 2_000_000
WINDOW_CHARS = 1_000_000
MATCH_TYPE = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"

_FACTOR = 0x9E3779B1
_FILTER_BITS = 22
_SPACES = re.compile(r"\s\s+")
_BORDER = "￿"  # a noncharacter between joined texts


def _plain(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """Lower case with runs of white space as one blank and none at the ends.

    Also returns the places of the shortened runs and the number of characters
    left out before the first, after the first and so on.
    """
    low = text.lower()
    if len(low) != len(text):  # one character for one character
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    plain = " ".join(low.split())
    left_out = [len(low) - len(low.lstrip())]
    places = []
    if len(plain) < len(low):
        for run in _SPACES.finditer(low, left_out[0], len(low.rstrip())):
            places.append(run.start() - left_out[-1])
            left_out.append(left_out[-1] + run.end() - run.start() - 1)
    return plain, np.array(places, dtype=np.int64), np.array(left_out, dtype=np.int64)


def _qgram_hashes(text: str, q: int) -> np.ndarray:
    """A 32-bit hash of the q-gram at every position, built by doubling."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    n = len(codes) - q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint32)
    total, power, width, done = np.zeros(n, dtype=np.uint32), codes + np.uint32(1), 1, 0
    while done < q:
        if q & width:
            total = total * np.uint32(pow(_FACTOR, width, 2**32)) + power[done:done + n]
            done += width
        if done < q:
            power = power[:-width] * np.uint32(pow(_FACTOR, width, 2**32)) + power[width:]
            width *= 2
    return total ^ (total >> np.uint32(15))


def banded_alignment(item: np.ndarray, region: np.ndarray, max_edits: int) -> tuple[int, int, int] | None:
    """Best placing of the whole item in a region: (edits, start, end), or None beyond ``max_edits``.

    The region holds the item's text with at most ``slack`` characters around
    it, so cell (i, j) lies on diagonal j - i between 0 and slack.
    """
    slack = len(region) - len(item)
    width = slack + 2 * max_edits + 1
    far = 1 << 20
    padded = np.full(len(item) + width, -1, dtype=np.int64)
    padded[max_edits:max_edits + len(region)] = region[:len(item) + width - max_edits]
    steps = np.arange(width)
    diagonal = steps - max_edits  # j - i
    cost = np.where((diagonal >= 0) & (diagonal <= len(region)), 0, far)
    start = diagonal.copy()
    drop, drop_start = np.full(width, far), np.zeros(width, dtype=np.int64)
    for i in range(len(item)):
        change = cost + (padded[i:i + width] != item[i])
        drop[:-1], drop_start[:-1] = cost[1:] + 1, start[1:]
        better = drop < change
        change, begin = np.where(better, drop, change), np.where(better, drop_start, start)
        column = diagonal + i + 1
        change = np.where((column < 0) | (column > len(region)), far, change)
        # Insertions run along the band: the best earlier cell plus its distance.
        ranked = np.minimum.accumulate((change - steps) * width + steps)
        source = ranked % width
        cost, start = ranked // width + steps, begin[source]
        if i % 8 == 7 and cost.min() > max_edits:
            return None
    best = int(np.argmin(cost))
    if cost[best] > max_edits:
        return None
    return int(cost[best]), int(start[best]), int(diagonal[best] + len(item))


class BenchmarkIndex:
    """Positions of all q-grams of a bounded set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], q: int = Q, max_edit_rate: float = MAX_EDIT_RATE):
        self.q, self.ids, self.texts = q, [], []
        hashes, owners, places = [], [], []
        for item_id, text in items:
            text = _plain(text)[0]
            if len(text) < q:
                continue
            grams = _qgram_hashes(text, q)
            hashes.append(grams)
            owners.append(np.full(len(grams), len(self.ids)))
            places.append(np.arange(len(grams)))
            self.ids.append(item_id)
            self.texts.append(text)
        lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        # Edits are capped so that the lemma's bound stays above zero.
        self.edits = np.minimum((lengths * max_edit_rate).astype(np.int64), (lengths - q) // q)
        self.bound = lengths + 1 - q - q * self.edits
        self.lengths = lengths
        joined = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint32)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owner = np.concatenate(owners)[order] if hashes else order
        self.place = np.concatenate(places)[order] if hashes else order
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint32(32 - _FILTER_BITS)] = True

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item number, start, end, edits) of every verified match in ``text``."""
        grams = _qgram_hashes(text, self.q)
        at = np.flatnonzero(self.filter[grams >> np.uint32(32 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, grams[at], "left")
        count = np.searchsorted(self.hashes, grams[at], "right") - low
        hit = np.repeat(low + count - np.cumsum(count), count) + np.arange(count.sum())
        owner, diagonal = self.owner[hit], np.repeat(at, count) - self.place[hit]
        step = np.maximum(self.edits[owner], 1)
        key = owner * (1 << 40) + (diagonal // step + (1 << 20))
        keys, counts = np.unique(key, return_counts=True)
        follows = np.append(keys[1:] == keys[:-1] + 1, False)
        both = counts + np.where(follows, np.append(counts[1:], 0), 0)
        items = keys >> 40
        done: dict[int, int] = {}
        for k in np.flatnonzero(both >= self.bound[items]):
            item, edits = int(items[k]), int(self.edits[items[k]])
            first = (int(keys[k] & ((1 << 40) - 1)) - (1 << 20)) * max(edits, 1)
            begin = max(0, first - edits)
            region = text[begin:first + int(self.lengths[item]) + 3 * max(edits, 1)]
            wanted = self.texts[item]
            exact = region.find(wanted)
            if exact >= 0:
                found = (0, exact, exact + len(wanted))
            else:
                as_codes = lambda s: np.frombuffer(s.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
                found = banded_alignment(as_codes(wanted), as_codes(region.ljust(len(wanted), _BORDER)), edits)
            if found and begin + found[1] >= done.get(item, 0):
                done[item] = begin + found[2]
                yield item, begin + found[1], begin + found[2], found[0]


def _windows(texts: list[str], overlap: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Join texts into buffers of bounded size; long texts are cut into overlapping windows.

    Yields the buffer with rows (text number, buffer position, text position).
    """
    parts, buffer, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - overlap), WINDOW_CHARS):
            piece = text[at:at + WINDOW_CHARS + overlap]
            parts.append((number, size, at))
            buffer.append(piece)
            size += len(piece) + 1
            if size >= WINDOW_CHARS:
                yield parts, _BORDER.join(buffer)
                parts, buffer, size = [], [], 0
    if parts:
        yield parts, _BORDER.join(buffer)


def _matcher(index: BenchmarkIndex) -> Callable[[Column], Column]:
    overlap = int((index.lengths + 4 * index.edits).max(initial=0)) + index.q
    shared = index

    @F.pandas_udf(MATCH_TYPE)
    def matches(texts: pd.Series) -> pd.Series:
        found: list[dict] = [{} for _ in range(len(texts))]
        plain = [_plain(text or "") for text in texts]
        for parts, buffer in _windows([p[0] for p in plain], overlap):
            begins = [p[1] for p in parts]
            for item, start, end, edits in shared.find(buffer):
                number, begin, at = parts[int(np.searchsorted(begins, start, "right")) - 1]
                _, places, left_out = plain[number]
                first, last = (int(p + left_out[np.searchsorted(places, p)]) for p in (start - begin + at, end - 1 - begin + at))
                found[number][shared.ids[item], first] = (last + 1, edits)
        return pd.Series([[{"item_id": i, "start": s, "end": e, "edits": d} for (i, s), (e, d) in sorted(m.items())]
                          for m in found])
    return matches


def benchmark_matches(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      q: int = Q, max_edit_rate: float = MAX_EDIT_RATE) -> Column:
    """An array column with the benchmark passages inside ``text``.

    Each block of the benchmark is read by itself and has a bounded size, so
    its index can go to every task.
    """
    ship_code(benchmark.sparkSession)
    items = benchmark.where(F.length(text_col) >= q).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    columns = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        columns.append(_matcher(BenchmarkIndex([(r["id"], r["text"]) for r in rows], q, max_edit_rate))(text))
    return columns[0] if len(columns) == 1 else F.concat(*columns)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           q: int = Q, max_edit_rate: float = MAX_EDIT_RATE) -> DataFrame:
    """One row per benchmark passage found: document id, item id, character span and edits."""
    found = docs.select(F.col(id_col), benchmark_matches(F.col(text_col), benchmark, q=q, max_edit_rate=max_edit_rate).alias("m"))
    return found.select(id_col, F.inline("m"))


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                  spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
