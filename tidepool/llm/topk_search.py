"""Exact top-k inner products over a bit-sliced index.

Vector components are scaled to integers.  An index block stores each bit of
each component as one bitmap over the block's vectors.  For a query the
component bitmaps are added, weighted by the query's components, into bitmaps
of the scores; the best rows are then selected from the most significant slice
downwards, and rows that tie at the boundary are resolved exactly by their id.

Vectors that are null, or hold a null or non-finite component, take no part, nor
do those with a component beyond 2**27 after scaling, whose scores might not fit
a 64-bit number.  A query that occurs twice gets its neighbours twice.  Shorter vectors count as padded
with zeros, and repeated rows are scored as separate candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.session import materialize, ship_code

SCALE = 256
TOP = 5
QUERY_STEP = 50
BLOCK_ROWS = 1 << 15
QUERY_BLOCK_ROWS = 1 << 9
LARGEST_COMPONENT = 1 << 27


def add_slices(weighted: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps given by binary place into one bitmap per place of the total.

    Three bitmaps of a place become their parity there and their majority one
    place higher, until one is left.
    """
    total, place = [], 0
    while place < len(weighted):
        stack = weighted[place]
        rows = np.concatenate(stack) if stack else None
        while rows is not None and len(rows) > 1:
            n = len(rows) // 3
            if n:
                a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
                parity = a ^ b
                carry = (a & b) | (parity & c)
                rows = np.concatenate((parity ^ c, rows[3 * n:]))
            else:
                carry, rows = rows[:1] & rows[1:], rows[:1] ^ rows[1:]
            if place + 1 == len(weighted):
                weighted.append([])
            weighted[place + 1].append(carry)
        total.append(rows[0] if rows is not None else None)
        place += 1
    return total


class SliceIndex:
    """Bitmaps of the component bits of one block of vectors, sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = self.vectors.min(0), self.vectors.max(0)
        span = self.high - self.low
        self.bits = np.array([int(s).bit_length() for s in span])
        # A query component below zero weights the distance from the top instead, so all terms are positive.
        self.rising = [self._slices(self.vectors[:, d] - self.low[d], self.bits[d]) for d in range(len(span))]
        self.falling = [self._slices(self.high[d] - self.vectors[:, d], self.bits[d]) for d in range(len(span))]
        self.everyone = self._slices(np.ones(len(ids), dtype=np.int64), 1)[0]

    @staticmethod
    def _slices(values: np.ndarray, bits: int) -> np.ndarray:
        padded = np.zeros(-(-len(values) // 64) * 64, dtype=np.int64)
        padded[:len(values)] = values
        planes = (padded[None, :] >> np.arange(bits)[:, None]) & 1
        return np.packbits(planes.astype(np.uint8), axis=1, bitorder="little").view(np.uint64)

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own."""
        weighted: list[list[np.ndarray]] = [[]]
        for d in np.flatnonzero(query):
            weight, slices = abs(int(query[d])), self.rising[d] if query[d] > 0 else self.falling[d]
            for place in range(weight.bit_length()):
                if weight >> place & 1:
                    while len(weighted) < place + len(slices):
                        weighted.append([])
                    for bit in range(len(slices)):
                        weighted[place + bit].append(slices[bit:bit + 1])
        undecided, chosen = self.everyone.copy(), np.zeros_like(self.everyone)
        low, high = np.searchsorted(self.ids, [own_id, own_id + 1])
        for row in range(low, high):
            undecided[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        need = k
        for plane in reversed(add_slices(weighted)):
            if plane is None:
                continue
            ones = undecided & plane
            count = int(np.bitwise_count(ones).sum())
            if count > need:
                undecided = ones
            else:
                chosen |= ones
                need -= count
                undecided &= ~plane
                if not need:
                    break
        rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        # Rows are sorted by id, so the first ones at the boundary win the tie.
        best = np.concatenate((rows(chosen), rows(undecided)[:need] if need else np.zeros(0, dtype=np.int64)))
        return self.ids[best], self.vectors[best] @ query


def _matrix(vectors: list) -> np.ndarray:
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), max(width, 1)), dtype=np.int64)
    for row, v in enumerate(vectors):
        out[row, :len(v)] = v
    return out


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, index = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.block != block:
                    vectors = np.frombuffer(row.vectors, np.int32).reshape(-1, row.width).astype(np.int64)
                    index, block = SliceIndex(np.frombuffer(row.ids, np.int64), vectors), row.block
                queries = np.frombuffer(row.query_vectors, np.int32).reshape(-1, row.query_width).astype(np.int64)
                shared = min(row.width, row.query_width)
                found = []
                for own, copy, query in zip(np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.query_copies, np.int64), queries):
                    padded = np.zeros(row.width, dtype=np.int64)
                    padded[:shared] = query[:shared]
                    ids, scores = index.top(padded, int(own), k)
                    found.append(pd.DataFrame({"copy": copy, "query_id": own, "vec_id": ids, "score": scores}))
                yield pd.concat(found)
    return search


def _packed(df: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of at most about ``block_rows`` vectors, each packed into one row."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _matrix(rows["vector"].tolist()).astype(np.int32)
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "width": [vectors.shape[1]],
                             "ids": [rows["id"].to_numpy(np.int64).tobytes()], "copies": [rows["copy"].to_numpy(np.int64).tobytes()],
                             "vectors": [vectors.tobytes()]})
    blocks = 1 + df.count() // block_rows
    return (df.withColumn("block", F.pmod(F.xxhash64("id", "copy"), F.lit(blocks)))
            .groupBy("block").applyInPandas(pack, "block long, width int, ids binary, copies binary, vectors binary"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each row of ``queries``.

    Every block of queries meets every block of vectors once; only the k best
    of each block are kept before the results are merged.
    """
    ship_code(vectors.sparkSession)

    def scaled(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        fits = x.isNotNull() & F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST_COMPONENT, F.lit(False)))
        whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("int"))
        return df.where(fits).select(F.col(id_col).alias("id"), whole.alias("vector"), F.monotonically_increasing_id().alias("copy"))

    index = materialize(_packed(scaled(vectors), BLOCK_ROWS).drop("copies"), "vector-blocks")
    asked = materialize(_packed(scaled(queries), QUERY_BLOCK_ROWS), "query-blocks").select(
        F.col("block").alias("query_block"), F.col("width").alias("query_width"),
        F.col("ids").alias("query_ids"), F.col("copies").alias("query_copies"), F.col("vectors").alias("query_vectors"))
    blocks = 1 + (asked.agg(F.max("query_block")).first()[0] or 0)
    pairs = (index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(asked, "query_block").repartition("block", "query_block"))
    found = pairs.mapInPandas(_search(k), "copy long, query_id long, vec_id long, score long")
    best = Window.partitionBy("copy").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
