"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard.  A partial
partition is a set of groups already split over all shards; differencing
repeatedly takes the two partial partitions with the largest spread and adds
the heavy parts of one to the light parts of the other.

Tasks difference bounded blocks of groups, and the resulting partial partitions
(one row per block) are differenced again in bounded blocks until one is left.
A group's shard follows from its part in each level.

Null and empty texts have no bytes and form one group.  Rows with the same id
are sharded as separate documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.numbering import LocalRanks, global_ranks
from tidepool.session import materialize, ship_code

SHARDS = 8
BLOCK_GROUPS = 20_000
BLOCK_PARTITIONS = 4096


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions [n, shards] into one.

    Returns the shard of every part and the total per shard.
    """
    n, shards = sums.shape
    order = np.argsort(sums, axis=1, kind="stable")
    heap, totals, members = [], [], []
    for i in range(n):
        ranked = sums[i][order[i]].tolist()  # ascending
        totals.append(ranked)
        members.append(None)
        heap.append((ranked[0] - ranked[-1], i))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = [x + y for x, y in zip(totals[a], reversed(totals[b]))]
        rank = sorted(range(shards), key=joined.__getitem__)
        totals.append([joined[r] for r in rank])
        members.append((a, b, rank))
        heapq.heappush(heap, (totals[-1][0] - totals[-1][-1], len(totals) - 1))
    # Follow every position of the last partition back to the parts it came from.
    place: list = [None] * len(totals)
    place[-1] = list(range(shards))
    shard_of = np.empty((n, shards), dtype=np.int64)
    for node in range(len(totals) - 1, -1, -1):
        if members[node] is None:
            shard_of[node, order[node]] = place[node]
        else:
            a, b, rank = members[node]
            of_a = [0] * shards
            for position, r in enumerate(rank):
                of_a[r] = place[node][position]
            place[a], place[b] = of_a, of_a[::-1]
        place[node] = None
    return shard_of, np.array(totals[-1], dtype=np.int64)


def _block_groups(shards: int):
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def emit() -> pd.DataFrame:
            rows = pd.concat(held)
            sums = np.zeros((len(rows), shards), dtype=np.int64)
            sums[:, -1] = rows["bytes"]
            shard_of, totals = difference(sums)
            return pd.DataFrame({"group": rows["group"], "part": shard_of[:, -1].astype(np.int32),
                                 "block": task * 2**32 + number, "sums": [totals.tolist()] * len(rows)})
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BLOCK_GROUPS:
                yield emit()
                held, size, number = [], 0, number + 1
        if size:
            yield emit()
    return split


def balanced_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(group, shard) for groups (group, bytes), with nearly equal bytes per shard."""
    parts = materialize(groups.select("group", "bytes").mapInPandas(
        _block_groups(shards), "group binary, part int, block long, sums array<long>"), "shard-parts")
    assigned = parts.select("group", "part", "block")
    level = parts.select("block", "sums").distinct()
    while True:
        rows = level.count()

        def combine(held: pd.DataFrame) -> pd.DataFrame:
            shard_of, totals = difference(np.array(held["sums"].tolist(), dtype=np.int64))
            return pd.DataFrame({"block": held["block"], "places": shard_of.tolist(), "upper": held["upper"],
                                 "sums": [totals.tolist()] * len(held)})
        blocks = 1 + rows // BLOCK_PARTITIONS
        merged = materialize(level.withColumn("upper", F.pmod(F.xxhash64("block"), F.lit(blocks))).groupBy("upper")
                             .applyInPandas(combine, "block long, places array<int>, upper long, sums array<long>"),
                             "shard-levels")
        assigned = assigned.join(merged.select("block", "places", "upper"), "block").select(
            "group", F.expr("places[part]").alias("part"), F.col("upper").alias("block"))
        if blocks == 1:
            return assigned.select("group", F.col("part").alias("shard"))
        level = merged.select(F.col("upper").alias("block"), "sums").distinct()


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its size, shard and gapless slot in the shard."""
    ship_code(docs.sparkSession)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sized = materialize(docs.select(F.col(id_col).alias("id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                                    F.crc32(data).alias("text_crc32"), F.unhex(F.md5(data)).alias("group")), "shard-sizes")
    placed = sized.join(balanced_groups(sized.groupBy("group").agg(F.sum("size").alias("bytes")), shards), "group")

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, task = LocalRanks(shards), TaskContext.get().partitionId()
        for batch in batches:
            yield batch.assign(task=task, local_rank=ranks.number(batch["shard"].to_numpy(np.int64)))
    id_type = docs.schema[id_col].dataType.simpleString()
    numbered = materialize(placed.select("id", "size", "text_crc32", "shard").mapInPandas(
        number, f"id {id_type}, size long, text_crc32 long, shard int, task int, local_rank long"), "shard-slots")
    return global_ranks(numbered, ["shard"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
