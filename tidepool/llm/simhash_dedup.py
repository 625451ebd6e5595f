"""SimHash near-duplicate groups, searched through Gray-ordered indexes.

Each text becomes a 64-bit fingerprint of its word shingles; fingerprints that
differ in at most ``max_bits`` bits are linked, and linked documents form a
component named by its smallest id.

The search never compares all pairs.  Two codes within d bits agree on at
least one of d + 1 bit segments, so the codes are sorted d + 1 times by Gray
rank, each time with another segment rotated to the top: codes that share the
segment are then neighbours.  Runs of sorted codes are factored into nodes
that keep the bits all their codes share (a mask and a pattern).  Two nodes
are compared code by code only when they share a top segment and their
patterns differ in at most d common bits; otherwise the whole group is pruned.

Null and empty texts have fingerprint zero and are linked like any others.
Documents without id are linked too; a component in which none has an id has
no name.  Only the id and text columns are read, so other columns may have any
name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.components import connected_components, star_edges
from tidepool.session import materialize, ship_code

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
LEAF_CODES = 4096
NODE_CODES = 64
HELD_LINKS = 500_000

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    bit is set when more than half of the shingle hashes have it set; repeated
    shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
    # Each of the 8 bytes of a lane word counts one bit; 255 hashes fit before a byte overflows.
    lanes = (hashes[:, None] >> _SHIFTS) & _LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    ones = 2 * counts > len(hashes)  # [shift, byte], little-endian bytes
    return int(np.packbits(ones.T.reshape(-1), bitorder="little").view(np.int64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the sequence of Gray codes."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _rotate(codes: np.ndarray, bits: int) -> np.ndarray:
    return codes if not bits else (codes << np.uint64(bits)) | (codes >> np.uint64(64 - bits))


class _Nodes:
    """Groups of neighbouring codes with the bits that each group shares."""

    def __init__(self, codes: np.ndarray, top_bits: int):
        self.codes = codes
        self.starts = np.arange(0, len(codes), NODE_CODES)
        both, either = np.bitwise_and.reduceat(codes, self.starts), np.bitwise_or.reduceat(codes, self.starts)
        self.mask, self.pattern = ~(both ^ either), both
        segment = gray_rank(codes) >> np.uint64(64 - top_bits)
        ends = np.minimum(self.starts + NODE_CODES, len(codes)) - 1
        self.first, self.last = segment[self.starts], segment[ends]


def linked_codes(left: np.ndarray, right: np.ndarray, top_bits: int, max_bits: int,
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes within ``max_bits`` that share their top segment, node by node.

    Both inputs are sorted by Gray rank.  Pairs of nodes are pruned as a whole
    when their segments cannot meet or their shared patterns differ too much.
    """
    a, b = _Nodes(left, top_bits), _Nodes(right, top_bits)
    lo = np.searchsorted(b.last, a.first, "left")
    hi = np.searchsorted(b.first, a.last, "right")
    for i in range(len(a.starts)):
        js = np.arange(lo[i], hi[i])
        apart = np.bitwise_count((a.pattern[i] ^ b.pattern[js]) & a.mask[i] & b.mask[js])
        mine = left[a.starts[i]:a.starts[i] + NODE_CODES]
        for j in js[apart <= max_bits]:
            theirs = right[b.starts[j]:b.starts[j] + NODE_CODES]
            x, y = np.nonzero(np.bitwise_count(mine[:, None] ^ theirs[None, :]) <= max_bits)
            yield x + a.starts[i], y + b.starts[j]


def _orders(max_bits: int):
    """Repeat each code once per bit segment, rotated so that the segment leads."""
    segment = 64 // (max_bits + 1)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = batch["code"].to_numpy(np.int64).view(np.uint64)
            for order in range(max_bits + 1):
                rank = gray_rank(_rotate(codes, order * segment))
                yield pd.DataFrame({"segment_order": order, "node": batch["node"].to_numpy(),
                                    "sort_key": (rank ^ np.uint64(1 << 63)).view(np.int64)})
    return expand


def _leaves(max_bits: int):
    """Cut each sorted partition into leaves of bounded size."""
    segment = 64 // (max_bits + 1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for order, rows in batch.groupby("segment_order", sort=True):
                keys, nodes = rows["sort_key"].to_numpy(np.int64), rows["node"].to_numpy(np.int64)
                for at in range(0, len(keys), LEAF_CODES):
                    key, node = keys[at:at + LEAF_CODES], nodes[at:at + LEAF_CODES]
                    ends = key[[0, -1]] >> (64 - segment)
                    yield pd.DataFrame({"segment_order": [order], "leaf": [f"{key[0]}:{node[0]}"],
                                        "segments": [sorted({int(x) for x in ends})],
                                        "keys": [key.tobytes()], "nodes": [node.tobytes()]})
    return cut


def _codes_of(keys: bytes) -> np.ndarray:
    rank = np.frombuffer(keys, np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return rank ^ (rank >> np.uint64(1))


def _search(max_bits: int):
    """Links inside a leaf, or between two leaves, reduced to one star per group."""
    segment = 64 // (max_bits + 1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            two = "other_keys" in batch.columns
            for row in batch.itertuples(index=False):
                left, nodes = _codes_of(row.keys), np.frombuffer(row.nodes, np.int64)
                right, other = (_codes_of(row.other_keys), np.frombuffer(row.other_nodes, np.int64)) if two else (left, nodes)
                links, size = [np.zeros((2, 0), dtype=np.int64)], 0
                for a, b in linked_codes(left, right, segment, max_bits):
                    links.append(np.stack((nodes[a], other[b])))
                    size += len(a)
                    if size > HELD_LINKS:  # a large group of near copies has very many links but one star
                        links, size = [np.stack(star_edges(*np.concatenate(links, axis=1)))], 0
                node, root = star_edges(*np.concatenate(links, axis=1))
                yield pd.DataFrame({"node": node, "root": root})
    return search


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``."""
    spark = docs.sparkSession
    ship_code(spark)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    coded = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("code")), "simhash")
    # Codes stand for themselves in the search, since they are never null.
    codes = materialize(coded.groupBy("code").agg(F.min("id").alias("first_id")).withColumn("node", F.col("code")), "simhash-codes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (codes.select("code", "node").mapInPandas(_orders(max_bits), "segment_order int, node long, sort_key long")
               .repartitionByRange(parts, "segment_order", "sort_key")
               .sortWithinPartitions("segment_order", "sort_key"))
    leaves = materialize(ordered.mapInPandas(
        _leaves(max_bits), "segment_order int, leaf string, segments array<long>, keys binary, nodes binary"),
        "simhash-leaves")
    edge = "node long, root long"
    inside = leaves.select("keys", "nodes").mapInPandas(_search(max_bits), edge)
    # Leaves meet only where a segment runs across their border.
    border = leaves.withColumn("segment", F.explode("segments"))
    right = border.select("segment_order", "segment", F.col("leaf").alias("other"),
                          F.col("keys").alias("other_keys"), F.col("nodes").alias("other_nodes"))
    across = (border.join(right, ["segment_order", "segment"]).where("leaf < other")
              .select("keys", "nodes", "other_keys", "other_nodes").mapInPandas(_search(max_bits), edge))
    components = connected_components(inside.unionByName(across))
    grouped = codes.join(components, "node", "left").select("code", "first_id", F.coalesce("component", "node").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(names, "component").select("code", "component_id")
    return coded.join(labels, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def simhash_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
