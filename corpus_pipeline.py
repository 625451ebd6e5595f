"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last returns the pieces of the packed sequences.
Every stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.decontamination import benchmark_matches
from tidepool.llm.line_dedup import shorten_documents
from tidepool.llm.packing import TOKENIZER_FILE, pack_documents
from tidepool.llm.simhash_dedup import near_duplicate_components
from tidepool.llm.toxicity import fit_toxicity, toxicity_score
from tidepool.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier scores 0.5 or higher."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that earlier documents hold; no document is dropped."""
    return shorten_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each SimHash component: the one with the smallest id.

    Rows are numbered first, so that repeated and missing ids are told apart.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    texts = rows.select("number", "row.doc_id", "row.text")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    kept = (near_duplicate_components(texts, "number").join(texts.select("number", "doc_id"), "number")
            .groupBy("component_id").agg(F.min_by("number", order).alias("number")))
    return rows.join(kept, "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = benchmark_matches(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(found) == 0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of fixed length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
