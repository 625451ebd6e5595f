"""Removal of repeated runs of lines, found by winnowing.

Lines, and sentences within a line, are the units of a text.  They are compared
without the white space around them, so a sentence is the same inside a line,
before a line break and at the end of a text; each counts with its bare length
and one character for the space after it.  A window is the
shortest run of units from some unit on that reaches ``MIN_CHARS`` characters,
or ``MAX_UNITS`` short units that reach at least ``MIN_LIST_CHARS`` together;
the unit with the smallest hash in each window is a fingerprint.  Two texts that
share a window share its fingerprint, so every repeated run of that length is
guaranteed to be found, although only the fingerprints are compared first.

Around each fingerprint that occurs more than once, all windows that contain it
are compared as a whole, those that begin before it and those that end after
it.  Overlapping matches extend the run both ways.  A window is removed if the
same window occurs earlier, in the order of id and position; the first
occurrence always stays.  All groups are counted by aggregation, so a line that
stands in most documents is never gathered in one place.

Null texts stay null and empty texts empty; a text that only repeats earlier
ones becomes empty.  Rows with the same id and text count as one document.  No
row is dropped.  Other columns are not read and may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.session import materialize

MIN_CHARS = 120
MAX_UNITS = 8
MIN_LIST_CHARS = 40  # for runs of short lines, such as lists and verse
# After a line break, or after the blank that follows the end of a sentence.
# The first condition only rules out most places quickly.
UNIT_BORDER = r"(?<=[\n ])(?<=\n|\p{L}[.!?] )(?!\z)"


def _window_units(step: int) -> str:
    """SQL for the number of units from ``i`` on, forwards or backwards, that make a window."""
    sums, branches = [], []
    for n in range(MAX_UNITS):
        sums.append(f"get(chars, i + ({step * n}))")
        branches.append(f"WHEN {' + '.join(sums)} >= {MIN_CHARS} THEN {n + 1}")
    branches.append(f"WHEN {' + '.join(sums)} >= {MIN_LIST_CHARS} THEN {MAX_UNITS}")
    return f"CASE {' '.join(branches)} END"


def _around(positions: str, low: int, high: int) -> str:
    """SQL for all unit positions within a distance of the given ones."""
    return (f"array_distinct(flatten(transform({positions}, p -> "
            f"sequence(greatest(p + ({low}), 0), least(p + ({high}), size(chars) - 1)))))")


def repeated_windows(units: DataFrame) -> DataFrame:
    """Windows (id, first, units, content) that occur earlier, from rows (id, hashes, chars)."""
    starts = F.expr(f"filter(transform(sequence(0, size(chars) - 1), i -> struct(i AS first, {_window_units(1)} AS n)), "
                    "w -> w.n IS NOT NULL)")
    lowest = F.expr("""array_distinct(transform(starts, w -> element_at(transform(
        array(slice(hashes, w.first + 1, w.n)), s -> struct(array_min(s) AS hash,
        CAST(w.first + array_position(s, array_min(s)) - 1 AS INT) AS position)), 1)))""")
    fingerprints = materialize(units.withColumn("starts", starts).select("id", F.explode(lowest).alias("f"))
                               .select("id", "f.hash", "f.position"), "fingerprints")
    # Both counts are written before their joins: only joins between two plain tables are split at a very common key.
    shared = materialize(fingerprints.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "shared")
    matched = (fingerprints.join(shared, "hash", "left_semi").groupBy("id")
               .agg(F.collect_set("position").alias("positions")))
    # Windows that begin at or before a shared fingerprint, and windows that end at or after it.
    forward = F.expr(f"transform({_around('positions', 1 - MAX_UNITS, 0)}, i -> struct(i AS first, {_window_units(1)} AS n))")
    backward = F.expr(f"transform(transform({_around('positions', 0, MAX_UNITS - 1)}, i -> struct(i AS last, {_window_units(-1)} AS n)), "
                      "w -> struct(w.last - w.n + 1 AS first, w.n AS n))")
    windows = (units.join(matched, "id").withColumn("w", F.explode(F.array_union(forward, backward)))
               .where("w.n IS NOT NULL")
               .select("id", "w.first", F.col("w.n").alias("n"), F.expr("xxhash64(slice(hashes, w.first + 1, w.n))").alias("content")))
    windows = materialize(windows, "windows")
    origin = materialize(windows.groupBy("content").agg(F.min(F.struct("id", "first")).alias("origin"), F.count(F.lit(1)).alias("copies"))
                         .where("copies > 1").select("content", "origin"), "origins")
    # A run that overlaps its own first occurrence stays.
    later = (F.col("id") > F.col("origin.id")) | ((F.col("id") == F.col("origin.id")) & (F.col("first") >= F.col("origin.first") + F.col("n")))
    return windows.join(origin, "content").where(later).select("id", "first", "n", "content")


def _bare(unit: Column) -> Column:
    """A unit without the blanks, tabs and line breaks around it."""
    return F.trim(unit, F.lit(" \t\r\n"))


def _unit_columns(text: Column) -> list[Column]:
    units = F.split(text, UNIT_BORDER)
    return [F.transform(units, lambda u: F.xxhash64(_bare(u))).alias("hashes"),
            F.transform(units, lambda u: F.length(_bare(u)) + 1).alias("chars")]


def _cut_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with its shortened ``text`` and ``removed_units``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    units = materialize(texts.where(F.length("text") >= MIN_LIST_CHARS - 1).select("id", *_unit_columns(F.col("text"))).distinct(), "units")
    repeats = repeated_windows(units).groupBy("id").agg(F.collect_set(F.struct("first", "n", "content")).alias("repeats"))

    # The units are bound as a lambda's argument, so that each text is split once.
    def cut(parts: Column) -> Column:
        hashes = F.transform(parts, lambda u: F.xxhash64(_bare(u)))
        # Rows that share an id may differ in text, so each window is checked against the row's own units.
        removed = F.element_at(F.transform(F.array(hashes), lambda h: F.array_distinct(F.flatten(F.transform(
            F.filter("repeats", lambda r: F.xxhash64(F.slice(h, r["first"] + 1, r["n"])) == r["content"]),
            lambda r: F.sequence(r["first"], r["first"] + r["n"] - 1))))), 1)
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), removed)
        text = F.transform(F.array(kept), lambda ks: F.struct(
            F.array_join(F.transform(ks, lambda k: F.get(parts, k)), "").alias("text"),
            (F.size(parts) - F.size(ks)).alias("removed_units")))
        return F.element_at(text, 1)
    text = F.col("row")[text_col]
    shortened = F.element_at(F.transform(F.array(F.split(text, UNIT_BORDER)), cut), 1)
    unchanged = F.struct(text.alias("text"), F.lit(0).alias("removed_units"))
    joined = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")).join(repeats, "id", "left")
    return joined.select("row", F.when(F.col("repeats").isNull(), unchanged).otherwise(shortened).alias("cut"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, text without later repeats, and the number of removed units."""
    cut = _cut_repeats(docs.select(id_col, text_col), id_col, text_col)
    return cut.select(F.col("row")[id_col].alias(id_col), F.col("cut.text").alias(text_col), "cut.removed_units")


def shorten_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with all its columns, the text without later repeats and its length brought up to date."""
    def column(name: str) -> Column:
        old = F.col("row")[name]
        if name == text_col:
            return F.col("cut.text").alias(name)
        if name == length_col:
            changed = F.col("cut.removed_units") > 0
            return F.when(changed, F.length("cut.text")).otherwise(old).cast(docs.schema[name].dataType).alias(name)
        return old.alias(name)
    return _cut_repeats(docs, id_col, text_col).select(*map(column, docs.columns))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier documents hold."""
    return remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
