"""Alignment of the tokens that two tokenizers give for the same texts.

Two tokens are linked where their byte ranges overlap, and a text is cut into
groups where tokens of both sides end together.  The token lists of many
documents are merged in lockstep: one vector holds a pointer pair for every
document, each step links the tokens under all pointers, moves each pointer
whose token ends first, and drops documents that are done.  Long documents are
opened at several common token ends at once, so they take no more steps.

The merge is kept as one byte for each link: 1 if the first tokenizer moves on
after it, 2 if the second does, 3 at a cut.  Links, groups and counts follow
from these bytes and the token ids.

Texts that are null or empty, or that a tokenizer changes (its tokens do not
spell the text with a blank before it), have no tokens.  Rows with the same id
are separate documents, texts of any length are read whole, and an empty table
gives no rows.  Other columns are not read and may have any name.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.textarrays import row_blocks
from tidepool.session import materialize, ship_code, small_arrow_batches

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
LANE_TOKENS, LANE_SEARCH = 256, 64
TEXT_BLOCK = 1 << 19
LINK_BLOCK = 1 << 19
COMMON_PAIRS = 1 << 20
# How byte-level tokenizers split texts into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from a JSON file whose ids follow the order of the merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        # Printable characters of Latin-1 stand for their own byte, characters from 256 on for the others in order.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.spelling = [b""] * (max(ranks.values()) + 1)
        for spelled, i in ranks.items():
            self.spelling[i] = spelled
        self.encoding = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A tokenizer of word pieces, which puts a blank before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelling = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                         else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One byte per link (see above) for token ends of several documents, joined end to end.

    ``first`` holds the first token of each document on the first side.
    """
    # More starting points, at common token ends soon after every LANE_TOKENS tokens.
    probes = np.arange(LANE_TOKENS, len(a_ends) - LANE_SEARCH, LANE_TOKENS)[:, None] + np.arange(LANE_SEARCH)
    common = b_ends[np.searchsorted(b_ends, a_ends[probes])] == a_ends[probes]
    cuts = probes[np.arange(len(probes)), common.argmax(axis=1)][common.any(axis=1)]
    start = np.union1d(first, cuts + 1)
    a, stop = start.copy(), np.append(start[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    moves = np.zeros(len(a_ends) + len(b_ends), np.uint8)  # by the sum of both pointers, which grows with each link
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        a_moves, b_moves = a_end <= b_end, b_end <= a_end
        moves[a + b] = a_moves + 2 * b_moves
        a, b = a + a_moves, b + b_moves
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return moves[moves > 0]


def _lists(parts: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0] + [len(part) for part in parts])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, dtype), *parts])))


def align_tokens(docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of both tokenizers and their merge, one row per document: row, id, a_ids, b_ids, moves."""
    ship_code(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteLevelTokenizer(first_path), PieceTokenizer(second_path)
        lengths = [np.array([len(s) for s in side.spelling], np.int64) for side in sides]
        none = np.empty(0, np.int32)
        for rows in row_blocks(batches, "text", TEXT_BLOCK):
            texts = [text or "" for text in rows["text"].to_pylist()]
            ids = [[none] * len(texts), [none] * len(texts)]
            moves, spelled = [b""] * len(texts), []
            for i, (text, *pair) in enumerate(zip(texts, *(side.encode(texts) for side in sides))):
                want = (" " + text).encode()
                if text and all(b"".join(map(side.spelling.__getitem__, p)) == want for side, p in zip(sides, pair)):
                    ids[0][i], ids[1][i] = (np.array(p, np.int32) for p in pair)
                    spelled.append(i)
            if spelled:
                ends = [np.cumsum(size[np.concatenate([side[i] for i in spelled])]) for size, side in zip(lengths, ids)]
                first = np.cumsum([0] + [len(ids[0][i]) for i in spelled])
                merged = merge_in_lockstep(*ends, first[:-1])
                after = np.flatnonzero(merged & 1)[first[1:] - 1] + 1  # links up to the end of each document
                for i, a, b in zip(spelled, [0, *after.tolist()], after.tolist()):
                    moves[i] = merged[a:b].tobytes()
            yield pa.RecordBatch.from_arrays([rows["row"], rows["id"], *(_lists(side, np.int32) for side in ids), pa.array(moves, pa.binary())],
                                             ["row", "id", "a_ids", "b_ids", "moves"])
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        align, f"row long, id {id_type}, a_ids array<int>, b_ids array<int>, moves binary")


class Links:
    """The links of some aligned documents, as arrays over all of them."""

    def __init__(self, rows: pa.RecordBatch):
        self.a, self.b = (rows[side].flatten().to_numpy().astype(np.int64) for side in ("a_ids", "b_ids"))
        self.moves = np.frombuffer(b"".join(rows["moves"].to_pylist()), np.uint8)
        self.a_moves, self.b_moves, self.cut = self.moves & 1 > 0, self.moves & 2 > 0, self.moves == 3
        self.pairs = (self.a[np.cumsum(self.a_moves) - self.a_moves] << 32) + self.b[np.cumsum(self.b_moves) - self.b_moves]

    def group_texts(self, sizes: np.ndarray) -> list[str]:
        """Groups of each document as text: ``a1,a2|b1;a3|b2,b3``, for documents with that many tokens on both sides."""
        group = np.cumsum(self.cut) - self.cut
        a_through, b_through = np.cumsum(self.a_moves)[self.cut], np.cumsum(self.b_moves)[self.cut]
        parts = np.empty(len(self.a) + len(self.b), object)
        a_ends, b_ends = self.cut[self.a_moves], self.cut[self.b_moves]
        # The tokens of a group on the first side stand before those on the second.
        parts[np.arange(len(self.a)) + np.append(0, b_through)[group[self.a_moves]]] = _numbers(self.a, a_ends, "|")
        parts[np.arange(len(self.b)) + a_through[group[self.b_moves]]] = _numbers(self.b, b_ends, ";")
        ends = np.cumsum(sizes).tolist()
        return ["".join(parts[a:b])[:-1] for a, b in zip([0, *ends], ends)]


def _numbers(ids: np.ndarray, last: np.ndarray, end: str) -> np.ndarray:
    """Each id in decimal, with the mark that follows it."""
    distinct, place = np.unique(2 * ids + last, return_inverse=True)
    return np.array([f"{i >> 1}{end if i & 1 else ','}" for i in distinct.tolist()], dtype=object)[place]


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links join each pair of ids (pair, a_id, b_id, n), and whether no other pair of the b_id has more (best)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches, "moves", LINK_BLOCK):
            pair, n = np.unique(Links(rows).pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])
    counted = aligned.select("a_ids", "b_ids", "moves").mapInArrow(count, "pair long, n long")
    with small_arrow_batches(aligned.sparkSession):
        counted = materialize(counted.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    ids = counted.select("pair", F.shiftright("pair", 32).cast("int").alias("a_id"),
                         F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), "n")
    most = ids.groupBy("b_id").agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    return ids.join(most, "b_id").select("pair", "a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_summary(aligned: DataFrame, pairs: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Counts of each aligned document and a digest of its groups.

    The most frequent pairs, ``common_pairs`` at most, are looked up in tasks;
    the others are joined.
    """
    levels = pairs.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()  # 64 rows at most
    held, least = 0, 64
    for level in levels:
        held += level["count"]
        if held > common_pairs:
            break
        least = level["level"]
    is_common = F.floor(F.log2("n")) >= least
    common = pairs.where(is_common).select("pair", "n", "best").toPandas().sort_values("pair")
    known, count, best = (common[c].to_numpy() for c in ("pair", "n", "best"))
    known, count, best = np.append(known, np.iinfo(np.int64).max), np.append(count, 0), np.append(best, False).astype(bool)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches, "moves", LINK_BLOCK):
            links = Links(rows)
            n_links, n_a, n_b = (size(rows[column]).to_numpy().astype(np.int64) for size, column in (
                (pc.binary_length, "moves"), (pc.list_value_length, "a_ids"), (pc.list_value_length, "b_ids")))
            at = np.searchsorted(known, links.pairs)
            found = known[at] == links.pairs
            ends = np.cumsum(n_links)

            def per_document(values: np.ndarray) -> np.ndarray:
                total = np.append(0, np.cumsum(values))
                return total[ends] - total[ends - n_links]
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in links.group_texts(n_a + n_b)]
            rare = [links.pairs[a:b][~found[a:b]] for a, b in zip((ends - n_links).tolist(), ends.tolist())]
            counts = [n_a, n_b, per_document(links.cut), n_links, per_document(found & best[at]), per_document(np.where(found, count[at], 0))]
            yield pa.RecordBatch.from_arrays([rows["row"], rows["id"], *map(pa.array, counts), pa.array(digests, pa.string()), _lists(rare, np.int64)],
                                             ["row", "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"])
    id_type = aligned.schema["id"].dataType.simpleString()
    summary = aligned.mapInArrow(summarise, (
        f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups_sha256 string, rare array<long>"))
    with small_arrow_batches(aligned.sparkSession):
        summary = materialize(summary, "alignment")
    rare = summary.select("row", F.explode("rare").alias("pair")).join(pairs.where(~is_common), "pair").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("rare_best"), F.sum("n").alias("rare_sum"))
    joined = summary.join(rare, "row", "left")
    return joined.select("id", "n_a", "n_b", "n_groups", "n_links",
                         *[(F.col(c) + F.coalesce(extra, F.lit(0))).alias(c) for c, extra in (("n_best", "rare_best"), ("count_sum", "rare_sum"))],
                         "groups_sha256")


def aligned_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers, below TOKENIZER_DIR, line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with small_arrow_batches(spark):
        aligned = materialize(align_tokens(docs, os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE)), "aligned-tokens")
    pairs = materialize(count_pairs(aligned), "token-pairs")
    return alignment_summary(aligned, pairs).withColumnRenamed("id", "doc_id")
