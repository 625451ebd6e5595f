"""SNP genotypes: wide sample-by-marker rows to long calls, allele pairs,
codes and back to one row per sample.

Sample rows carry a 1-based source row number assigned by the reader, so
duplicate sample ids stay apart and the wide output keeps source order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Nucleotide codes: A, C, G, T as 1-4; missing-allele markers as 0.
ALLELE_CODES = {"A": 1, "C": 2, "G": 3, "T": 4}
MISSING_ALLELES = ("-", "N")

ALLELE_SUFFIX = r"_Allele[0-9]+$"


def unpivot_calls(wide: DataFrame, id_cols: Sequence[str], column: str = "column",
                  value: str = "value") -> DataFrame:
    """Wide to long over every non-id column; null cells and ``skip_`` columns dropped."""
    values = [c for c in wide.columns if c not in id_cols and not c.startswith("skip_")]
    long = wide.unpivot(list(id_cols), values, column, value)
    return long.where(F.col(value).isNotNull())


def pair_alleles(long: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Per sample and gene, the first and last allele by column name.

    A blank allele cell was dropped by the unpivot, so the other allele
    fills both places.
    """
    gene = F.regexp_replace(F.col("column"), ALLELE_SUFFIX, "")
    return (long.withColumn("gene", gene)
            .groupBy(*id_cols, "gene")
            .agg(F.min_by("value", "column").alias("allele1"), F.max_by("value", "column").alias("allele2")))


def allele_code(cell: Column) -> Column:
    """A/C/G/T -> 1-4, '-' or 'N' -> 0, integer text -> itself, else null."""
    expr = F.when(cell.isin(*MISSING_ALLELES), F.lit(0))
    for base, code in ALLELE_CODES.items():
        expr = expr.when(cell == F.lit(base), F.lit(code))
    return expr.when(cell.rlike(r"\A[+-]?[0-9]+\z"), cell.try_cast("int"))


def encode_alleles(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("allele1", allele_code(F.col("allele1"))).withColumn(
        "allele2", allele_code(F.col("allele2")))


def pivot_genotypes(pairs: DataFrame, id_cols: Sequence[str], genes: Sequence[str],
                    order_cols: Sequence[str] = ("row_no",)) -> DataFrame:
    """One row per sample with ``<gene>_Allele1`` and ``<gene>_Allele2``, in
    source row order.  ``genes`` is the marker panel, passed explicitly so
    the pivot needs no extra pass to find its columns."""
    wide = (pairs.groupBy(*id_cols).pivot("gene", list(genes))
            .agg(F.first("allele1").alias("Allele1"), F.first("allele2").alias("Allele2")))
    return wide.orderBy(*order_cols)


def call_code(allele: Column) -> Column:
    expr = None
    for base, code in ALLELE_CODES.items():
        term = allele == F.lit(base)
        expr = F.when(term, F.lit(code)) if expr is None else expr.when(term, F.lit(code))
    return expr.when(allele.rlike(r"\A[+-]?[0-9]+\z"), allele.try_cast("int"))


def encode_call_pairs(calls: DataFrame, sample: str = "sample", call: str = "call") -> DataFrame:
    """Characters 1 and 3 of a call such as 'A:G' as two codes; 'no call' in
    any case gives (0, 0).  Control samples 'NTC' and null samples drop out."""
    c = F.col(call)
    no_call = F.lower(c) == F.lit("no call")
    rows = calls.where(F.col(sample).isNotNull() & (F.col(sample) != F.lit("NTC")))
    return rows.withColumn("allele1", F.when(no_call, F.lit(0)).otherwise(call_code(F.substring(c, 1, 1)))) \
               .withColumn("allele2", F.when(no_call, F.lit(0)).otherwise(call_code(F.substring(c, 3, 1))))


def scan_sectioned_text(spark: SparkSession, path: str, section: int = 2, skip: int = 2,
                        sep: str = ",") -> DataFrame:
    """Call rows from sectioned instrument exports.

    Each file is read whole (one export per row), carriage returns dropped
    and split into blank-line separated blocks; block ``section`` (0-based)
    loses its first ``skip`` lines, its next line is the header (position,
    sample, then one column per marker) and the rest are rows.  Returns
    (file, row_no, position, sample, marker, call).
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.regexp_replace("value", "\r", "").alias("text"))
    block = F.get(F.split(F.col("text"), r"\n[ \t]*\n"), section)
    lines = F.filter(F.split(block, "\n"), lambda x: F.trim(x) != F.lit(""))
    body = files.select("file", F.slice(lines, skip + 1, 1 << 30).alias("lines"))
    rows = body.select("file", F.split(F.get("lines", 0), sep).alias("header"),
                       F.posexplode(F.slice("lines", 2, 1 << 30)).alias("row_no", "line"))
    cells = rows.select("file", (F.col("row_no") + 1).alias("row_no"), "header",
                        F.split("line", sep).alias("cells"))
    marker_cells = F.slice(F.arrays_zip(F.col("header").alias("marker"), F.col("cells").alias("call")),
                           3, 1 << 30)
    return cells.select("file", "row_no", F.get("cells", 0).alias("position"),
                        F.get("cells", 1).alias("sample"), F.explode(marker_cells).alias("m")) \
        .select("file", "row_no", "position", "sample", F.col("m.marker").alias("marker"),
                F.col("m.call").alias("call"))
