"""Every operator and pipeline stage on empty tables, null ids, repeated rows and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm.decontamination import contaminated_documents
from tidepool.llm.language_id import fit_languages, language_of
from tidepool.llm.line_dedup import remove_repeated_lines
from tidepool.llm.packing import TOKENIZER_FILE, pack_documents
from tidepool.llm.pii_surrogates import replace_personal_data
from tidepool.llm.sharding import shard_documents
from tidepool.llm.simhash_dedup import near_duplicate_components
from tidepool.llm.topk_search import nearest_vectors

# Texts, ids and labels are made up for the test.  The extra columns have names that the operators use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, row int, code string, "
          "node string, hash string, content string, group string, units int, task int, rank int, place int")
STORY = " ".join(f"The {w} walked along the old harbour wall and counted {n} boats." for n, w in enumerate(
    ("baker", "sailor", "teacher", "painter", "farmer", "doctor")))
PASSAGE = "Which of the three rivers that cross the northern plain carries the most water in early spring?"


def _docs(spark, texts):
    rows = [(i, t, "en", None, len(t) if t is not None else None, "x", 1, "c", "n", "h", "k", "g", 2, 3, 4, 5) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return _docs(spark, [(None, "A row without an id stays."), (None, None), (1, STORY), (1, STORY), (2, STORY), (3, None), (4, ""),
                         (5, "Short."), (6, f"Exam notes. {PASSAGE} The answer is below.")])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


OPERATORS = {
    "line dedup": lambda d: remove_repeated_lines(d),
    "surrogates": lambda d: replace_personal_data(d, "key"),
    "sharding": lambda d: shard_documents(d),
    "near duplicates": lambda d: near_duplicate_components(d),
    "language": lambda d: d.select("doc_id", language_of(F.col("text"), fit_languages(d)).alias("p")),
    "packing": lambda d: pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_comes_back_once(odd, name):
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ids = [r["doc_id"] for r in OPERATORS[name](odd).collect()]
    assert sorted(ids, key=str) == sorted([None, None, 1, 1, 2, 3, 4, 5, 6], key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(odd, name):
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_benchmark_and_vectors_on_odd_rows(spark, odd, tables):
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    assert [(r["doc_id"], r["item_id"]) for r in contaminated_documents(odd, benchmark).collect()] == [(6, 1)]
    assert contaminated_documents(odd, benchmark.limit(0)).count() == 0
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [1.0, 1.0]), (3, [1.0, 1.0]), (4, [float("nan"), 1.0])],
                                    "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(3, 3 * 256 * 256)] * 2
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


# Ids that each stage keeps of the odd rows; nulls and empty texts are near copies of each other.
KEPT = {
    "toxicity": [None, None, 1, 1, 2, 3, 4, 5, 6],
    "line dedup": [None, None, 1, 1, 2, 3, 4, 5, 6],
    "near duplicates": [None, 1, 3, 5, 6],
    "decontamination": [None, None, 1, 1, 2, 3, 4, 5],
}


@pytest.mark.parametrize("name", KEPT)
def test_filtering_stages(spark, odd, tables, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, odd, tables)
    assert kept.columns == odd.columns
    assert sorted([r["doc_id"] for r in kept.collect()], key=str) == sorted(KEPT[name], key=str)
    assert stage(spark, odd.limit(0), tables).count() == 0
