"""Taxonomic backbone: composite keys, a BM25 name index and batch name search.

The index is a postings table (taxon, term, tf) with document lengths and
document frequencies.  Terms are counted per name and summed per taxon, so
a taxon's names are never concatenated into one value, and common terms
are aggregated with map-side partial counts before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidepool.functions.text import analyze
from tidepool.session import materialize

# BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75


def composite_keys(vernacular: DataFrame) -> DataFrame:
    """taxon id, language and name joined by '|', nulls skipped."""
    return vernacular.withColumn(
        "composite_key",
        F.concat_ws("|", F.col("taxon_id").cast("string"), F.col("language"), F.col("vernacular_name")))


def name_terms(taxa: DataFrame, vernacular: DataFrame) -> DataFrame:
    """(taxon_id, term) occurrences of each taxon's canonical and common names.

    Common names count only for taxa present in ``taxa``.
    """
    canonical = taxa.select("taxon_id", F.col("canonical_name").alias("text"))
    common = (vernacular.select("taxon_id", F.col("vernacular_name").alias("text"))
              .join(taxa.select("taxon_id"), "taxon_id", "left_semi"))
    names = canonical.unionByName(common).where(F.col("text").isNotNull())
    return names.select("taxon_id", F.explode(analyze(F.col("text"))).alias("term"))


def build_name_index(taxa: DataFrame, vernacular: DataFrame) -> DataFrame:
    """Postings (taxon_id, term, tf) with doc_len and df."""
    tf = name_terms(taxa, vernacular).groupBy("taxon_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    doc_len = tf.groupBy("taxon_id").agg(F.sum("tf").alias("doc_len"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (tf.join(doc_len, "taxon_id").join(df, "term")
            .select("taxon_id", "term", F.col("tf").cast("int"), F.col("doc_len").cast("int"),
                    F.col("df").cast("bigint")))


def search_name_index(index: DataFrame, queries: DataFrame, k: int = 10,
                      k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Top ``k`` taxa per query by BM25 over ``index``; ties by smaller taxon id.

    ``queries`` has one column ``query``.  Each distinct query gets a numeric
    id (materialised once, so the id is stable), candidates are the postings
    of the query's distinct terms, scores are summed per (query id, taxon)
    on 64-bit keys (as decimals, so that equal scores are equal in any order of
    summation), and the rank filter is planned as a window group limit,
    so each task keeps only its local top ``k`` per query before the final
    shuffle.  Query texts are joined back to the ``k`` hits at the end.
    """
    n_docs, avgdl = index.select("taxon_id", "doc_len").distinct().agg(
        F.count(F.lit(1)), F.avg("doc_len")).first()
    ids = materialize(queries.select("query").distinct().withColumn("qid", F.monotonically_increasing_id()),
                      "query_ids")
    q_terms = (ids.select("qid", F.explode(F.array_distinct(analyze(F.col("query")))).alias("term"))
               .distinct())
    hits = q_terms.join(index, "term")
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    norm = F.col("tf") + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("doc_len") / F.lit(float(avgdl)))
    scored = (hits.withColumn("s", idf * F.col("tf") * F.lit(k1 + 1.0) / norm)
              .groupBy("qid", "taxon_id")
              .agg(F.sum(F.col("s").cast("decimal(18,14)")).cast("double").alias("score")))
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("taxon_id").asc())
    top = scored.withColumn("hit_rank", F.row_number().over(w)).where(F.col("hit_rank") <= k)
    return (top.join(ids, "qid")
            .select("query", F.col("hit_rank").cast("int"), "taxon_id", "score"))
