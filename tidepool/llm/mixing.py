"""Mixing of document sources to target weights.

Every source gets a budget of words from its weight, and the mix takes each
source's documents in a random order until the budget is used up, beginning
again (a further epoch) where the budget exceeds the source.

The random order is a hash of id and text.  Documents are sorted by source and
hash over ranges of the whole table; the sizes of the ranges are summed first,
which shows the range that holds a source's cut, and only the rows of these
ranges are summed one by one.  A source that holds most of the corpus is spread
over many ranges.  The cut is one row for each source, so texts are never
shuffled.

Null texts hold no words and are not taken; a null source is a source of its
own.  Documents with the same id and text have the same place in the order, so
at a cut they share what is left in proportion to their sizes, rounded down.
Very long texts may be cut like any other; an empty table gives an empty mix.
Other columns are not read and may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidepool.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2


def _sorted_ranges(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """The rows sorted over the whole table and written, with the number of the range each one lies in."""
    return materialize(df.orderBy(*order).withColumn("range", F.spark_partition_id()), name)


def _ranges_before(ranges: DataFrame, groups: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each group and range the total of each value there (``range_<value>``) and in earlier ranges (``before_<value>``)."""
    totals = ranges.groupBy(*groups, "range").agg(*[F.sum(v).alias(f"range_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("*", *[F.coalesce(F.sum(f"range_{v}").over(earlier), F.lit(0)).alias(f"before_{v}") for v in values])


def _running(df: DataFrame, order: Sequence[Column], values: Sequence[str], name: str) -> DataFrame:
    """Add the total of each value over all rows that precede a row in ``order`` (``before_<value>``)."""
    ranges = _sorted_ranges(df, order, name)
    earlier = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranges.select("*", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"local_{v}") for v in values])
    return local.join(_ranges_before(ranges, [], values), "range").select(
        *df.columns, *[(F.col(f"local_{v}") + F.col(f"before_{v}")).alias(f"before_{v}") for v in values])


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target``, the words to take, to sources (source, source_size).

    Sources in the order of their names, null last, take the positive
    ``weights`` in turn.  Together they get ``share`` times the words of all
    sources.  No source gets more than ``most_epochs`` times its own words;
    what it can't use goes to the others by weight.
    """
    numbered = _running(sources.withColumn("row", F.lit(1)), [F.col("source").asc_nulls_last()], ["row"], "source-order")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("before_row") % len(weights) + 1).cast("int"))
    capped = numbered.select("source", "source_size", weight.alias("weight"),
                             (F.col("source_size") * F.lit(float(most_epochs))).alias("most"))
    filled = _running(capped, [F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()], ["most", "weight"], "source-fill")
    whole = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    if not whole[0]:
        return sources.withColumn("target", F.lit(0.0))
    budget = share * whole[0]
    # A source is full if the budget suffices for giving every weight as much as fills this source.
    full = F.col("before_most") + F.col("most") / F.col("weight") * (F.lit(whole[1]) - F.col("before_weight")) <= budget
    filled = filled.withColumn("full", full)
    used, open_weight = filled.agg(F.sum(F.when(F.col("full"), F.col("most"))), F.sum(F.when(~F.col("full"), F.col("weight")))).first()
    each = (budget - (used or 0.0)) / open_weight if open_weight else 0.0
    return filled.select("source", "source_size",
                         F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * each)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_epochs: int = MOST_EPOCHS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document with the number of its words that the mix takes.

    Columns: id, text, source, size (words), source_size, target (words to take
    from the source) and taken.  ``taken`` counts repeats: two and a half times
    the size stand for two copies and the first half of a third.
    """
    text = F.col(text_col)
    sized = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(id_col, text_col).alias("key"))
    # Written first, since sorting reads its input twice.
    ranges = _sorted_ranges(materialize(sized.select("source", "key", "size"), "mix-sizes"), [F.col("source"), F.col("key")], "mix-order")
    parts = materialize(_ranges_before(ranges, ["source"], ["size"]), "mix-ranges")
    targets = materialize(source_targets(parts.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                                         weights, share, most_epochs), "mix-targets")
    goal = F.round("target").cast("long")
    budgets = targets.where("source_size > 0").select(
        F.col("source").alias("of"), F.expr("CAST(round(target) AS LONG) div source_size").alias("epochs"),
        (goal % F.col("source_size")).alias("rest"))
    cut_range = parts.join(budgets, F.col("source").eqNullSafe(F.col("of"))).where(
        "before_size <= rest AND rest < before_size + range_size").select("of", "epochs", "rest", "range", "before_size")
    # Sum the keys of the ranges that hold a cut: one range for each source.
    held = ranges.withColumnRenamed("range", "in_range").join(
        cut_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("in_range") == F.col("range")))
    keys = held.groupBy("of", "epochs", "rest", "before_size", "key").agg(F.sum("size").alias("key_size"))
    earlier = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = keys.withColumn("left", F.col("rest") - F.col("before_size") - F.coalesce(F.sum("key_size").over(earlier), F.lit(0))).where(
        "0 <= left AND left < key_size").select("of", "epochs", F.col("key").alias("cut_key"), "left", "key_size")
    plan = materialize(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "epochs", "cut_key", "left", "key_size"), "mix-cuts")
    last = F.expr("""CASE WHEN key < cut_key THEN size
                     WHEN key = cut_key THEN CAST(left AS DECIMAL(19, 0)) * CAST(size AS DECIMAL(19, 0)) div key_size
                     ELSE 0 END""")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "text", "source", "size", "source_size", "target",
        F.when(F.col("size") == 0, F.lit(0)).otherwise(F.col("epochs") * F.col("size") + last).cast("long").alias("taken"))


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The training texts of a mix: one row (id, source, epoch, text) per copy, the last one cut after its words."""
    copies = mix.where("taken > 0").withColumn("epoch", F.explode(F.expr("sequence(1, CAST(ceil(taken / size) AS INT))")))
    words = F.expr("least(taken - (epoch - 1) * size, size)")
    head = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), words.cast("int")), "")
    return copies.select("id", "source", "epoch", F.when(words < F.col("size"), head).otherwise(F.col("text")).alias("text"))


def mixed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
