"""Row numbers within groups without sorting or gathering any group.

Tasks number the rows of each group as they emit them, and an offset per
(task, group) makes the numbers gapless over the whole table.  A group that
holds most rows stays spread over its tasks.  The table must have been written
before, so that every row keeps its task and local number.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F


class LocalRanks:
    """Counts rows per small non-negative integer group within one task."""

    def __init__(self, groups: int):
        self.seen = np.zeros(groups, dtype=np.int64)

    def number(self, group: np.ndarray) -> np.ndarray:
        """Zero-based local number of each row within its group."""
        order = np.argsort(group, kind="stable")
        sorted_group = group[order]
        first = np.searchsorted(sorted_group, sorted_group, "left")
        ranks = np.empty(len(group), dtype=np.int64)
        ranks[order] = np.arange(len(group)) - first + self.seen[sorted_group]
        self.seen += np.bincount(group, minlength=len(self.seen))
        return ranks


def global_ranks(df: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """Replace the columns ``task`` and ``local_rank`` by one gapless number per group."""
    sizes = df.groupBy(*groups, "task").agg(F.count(F.lit(1)).alias("task_rows"))
    before = Window.partitionBy(*groups).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "task", F.coalesce(F.sum("task_rows").over(before), F.lit(0)).alias("task_offset"))
    return (df.join(offsets, [*groups, "task"]).withColumn(name, F.col("local_rank") + F.col("task_offset"))
            .drop("task", "local_rank", "task_offset"))
