"""Toxicity scores from a small convolutional text classifier.

Words and their stems are hashed into embedding tables, filters of one, two
and three words slide over the text, and the strongest response of each filter
decides.  Filters are linear before the maximum, so each table row is multiplied
with the filters once and a text costs only look-ups and sums.

Scores are calibrated by language: the threshold that separates best is found
for each language's labelled texts and moved to 0.5.  The language comes from
the function words of the text itself, never from a column.

Null and empty texts, and texts without letters, get the score of no evidence.
The classifier learns from every labelled text, in tasks whose weights are
averaged; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.llm.textarrays import lowered_buffers, row_blocks, word_hashes
from tidepool.session import materialize, ship_code

BUCKETS = 1 << 17
STEM_BYTES = 5
EMBEDDING = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 4
# Texts that a task learns from at a time, and the pieces in which arrays of all tasks are added up.
BLOCK_BYTES = 8_000_000
PIECES = 256
# Scores before calibration are counted in steps of 0.01 from -30 to 30.
STEPS = np.arange(-3000, 3001) / 100
# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "de": ("der", "die", "und", "das", "ist", "nicht", "mit", "für"),
    "en": ("the", "and", "of", "that", "is", "for", "with", "was"),
    "es": ("el", "los", "las", "que", "y", "por", "del", "una"),
    "fr": ("le", "les", "des", "et", "est", "dans", "pour", "une"),
}


class _Words:
    """Bucket numbers of the words and stems of one text, and its language."""

    def __init__(self, word: np.ndarray, stem: np.ndarray, language: int):
        self.word, self.stem, self.language = word, stem, language


def _function_word_hashes() -> tuple[np.ndarray, np.ndarray]:
    hashes, owners = [], []
    for number, words in enumerate(FUNCTION_WORDS.values()):
        data = np.frombuffer(" ".join(words).encode() + b" ", dtype=np.uint8)
        hashes.append(word_hashes(data, STEM_BYTES)[1])
        owners.append(np.full(len(words), number))
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes)
    return hashes[order], owners[order]


_KNOWN, _KNOWN_LANGUAGE = _function_word_hashes()


def read_words(texts: list[str | None]):
    """The hashed words of each text, in order; texts without words are empty."""
    for _, data, starts in lowered_buffers(texts):
        at, whole, stem = word_hashes(data, STEM_BYTES)
        near = np.minimum(np.searchsorted(_KNOWN, whole), len(_KNOWN) - 1)
        language = np.where(_KNOWN[near] == whole, _KNOWN_LANGUAGE[near], len(FUNCTION_WORDS))
        mask = np.uint64(BUCKETS - 1)
        word, stem = (whole & mask).astype(np.int64), (stem & mask).astype(np.int64)
        cuts = np.append(np.searchsorted(at, starts), len(at))
        for low, high in zip(cuts[:-1], cuts[1:]):
            votes = np.bincount(language[low:high], minlength=len(FUNCTION_WORDS) + 1)[:-1]
            yield _Words(word[low:high], stem[low:high], int(votes.argmax()) if votes.any() else len(FUNCTION_WORDS))


def text_counts(docs: list[_Words], toxic: np.ndarray) -> np.ndarray:
    """Number of texts of each label, then those with each word bucket and with each stem bucket, by label."""
    seen = np.zeros((2, 2, BUCKETS))
    for doc, label in zip(docs, toxic):
        seen[0, label, np.unique(doc.word)] += 1
        seen[1, label, np.unique(doc.stem)] += 1
    return np.concatenate((np.bincount(toxic, minlength=2), seen.ravel()))


def both_labels(score_counts: np.ndarray) -> bool:
    return bool(score_counts.reshape(-1, 2, len(STEPS)).sum((0, 2)).all())


class ToxicityModel:
    """Hashed embeddings, filters of several widths, max pooling and a logistic output."""

    def __init__(self, texts: list[str | None], labels: list[int], seed: int = 11):
        """Learn from the given texts; :func:`fit_toxicity` learns from a table."""
        toxic = np.array(labels, dtype=np.int64)
        self.constant, self.only = len(set(labels)) < 2, float(max(labels, default=0))
        if self.constant:
            return
        docs = list(read_words(texts))
        held = np.random.default_rng(seed).random(len(docs)) < 0.2  # for the thresholds
        train = np.flatnonzero(~held)
        self.start(text_counts([docs[i] for i in train], toxic[train]), seed)
        self.learn([docs[i] for i in train], toxic[train], seed)
        self.project()
        counts = self.score_counts([docs[i] for i in np.flatnonzero(held)], toxic[held])
        self.calibrate(counts if both_labels(counts) else self.score_counts(docs, toxic))

    def start(self, counts: np.ndarray, seed: int = 11) -> None:
        """Random embeddings whose first dimension is each bucket's smoothed log-odds over texts.

        ``counts`` are those of :func:`text_counts`, over all texts to learn from.
        """
        self.constant = False
        rng = np.random.default_rng(seed)
        texts, counts = np.maximum(counts[:2], 1), counts[2:].reshape(2, 2, BUCKETS) + 1
        self.tables = []
        for seen in counts:
            rate = seen / texts[:, None]
            # Buckets seen in few texts say little: shrink them towards zero.
            weight = (seen.sum(0) - 2) / (seen.sum(0) + 8)
            table = rng.normal(0, 0.05, (BUCKETS, EMBEDDING))
            table[:, 0] = np.log(rate[1] / rate[0]) * weight / 2
            self.tables.append(table)
        # The first dimension holds the evidence counts; every filter starts by reading it.
        self.filters = [rng.normal(0, 0.05, (width, EMBEDDING, FILTERS)) for width in WIDTHS]
        for kernel in self.filters:
            kernel[:, 0] += 1 / len(kernel)
        self.output = np.full(len(WIDTHS) * FILTERS, 1 / (len(WIDTHS) * FILTERS))
        self.bias = np.array([-1.0])

    def learn(self, docs: list[_Words], toxic: np.ndarray, seed: int = 11) -> None:
        """Gradient descent over the texts, each of them EPOCHS times."""
        rng = np.random.default_rng(seed)
        for epoch in range(EPOCHS):
            for i in rng.permutation(len(docs)):
                self._step(docs[i], toxic[i], 0.05 / (1 + epoch))

    def weights(self) -> np.ndarray:
        """All that is learned, in one row."""
        return np.concatenate([part.ravel() for part in (*self.tables, *self.filters, self.output, self.bias)])

    def set_weights(self, weights: np.ndarray) -> None:
        for part in (*self.tables, *self.filters, self.output, self.bias):
            part[...] = weights[:part.size].reshape(part.shape)
            weights = weights[part.size:]

    def _step(self, doc: _Words, label: int, rate: float) -> None:
        """One step of gradient descent; only the words where a filter responds most get a gradient."""
        n = len(doc.word)
        if not n:
            return
        x = np.zeros((n + max(WIDTHS) - 1, EMBEDDING))
        x[:n] = self.tables[0][doc.word] + self.tables[1][doc.stem]
        columns = x @ np.concatenate([part for kernel in self.filters for part in kernel], axis=1)
        top, places, column = [], [], 0
        for width in WIDTHS:
            y = columns[:n, column:column + FILTERS]
            for j in range(1, width):
                y = y + columns[j:n + j, column + j * FILTERS:column + (j + 1) * FILTERS]
            column += width * FILTERS
            first = y.argmax(0)
            top.append(y[first, np.arange(FILTERS)])
            places.append(first + np.arange(width)[:, None])
        top = np.concatenate(top)
        error = 1 / (1 + np.exp(-np.clip(top @ self.output + self.bias[0], -30, 30))) - label
        slope = (rate * error * self.output).reshape(len(WIDTHS), 1, FILTERS, 1)
        self.output -= rate * error * top
        self.bias -= rate * error
        changes = []
        for kernel, place, g in zip(self.filters, places, slope):
            changes.append((g * kernel.transpose(0, 2, 1)).reshape(-1, EMBEDDING))
            kernel -= (g * x[place]).transpose(0, 2, 1)
        place, change = np.concatenate([p.ravel() for p in places]), np.concatenate(changes)
        inside = place < n
        np.subtract.at(self.tables[0], doc.word[place[inside]], change[inside])
        np.subtract.at(self.tables[1], doc.stem[place[inside]], change[inside])

    def project(self) -> None:
        """Multiply each table row with all filter columns, once."""
        columns = np.concatenate([kernel[j] for kernel in self.filters for j in range(len(kernel))], axis=1)
        self.projected = [(table @ columns).astype(np.float32) for table in self.tables]
        del self.tables

    def _raw(self, doc: _Words) -> float:
        n = len(doc.word)
        if not n:
            return float(self.bias[0])
        parts = self.projected[0][doc.word] + self.projected[1][doc.stem]
        top, column = [], 0
        for width in WIDTHS:
            y = parts[:, column:column + FILTERS]
            column += FILTERS
            for j in range(1, width):
                y = y.copy() if j == 1 else y
                y[:max(n - j, 0)] += parts[j:, column:column + FILTERS]
                column += FILTERS
            top.append(y.max(0))
        return float(np.concatenate(top) @ self.output + self.bias[0])

    def score_counts(self, docs: list[_Words], toxic: np.ndarray) -> np.ndarray:
        """Number of texts by language, label and step of the score before calibration."""
        counts = np.zeros((len(FUNCTION_WORDS) + 1, 2, len(STEPS)))
        step = np.searchsorted(STEPS[1:], [self._raw(doc) for doc in docs])
        np.add.at(counts, ([doc.language for doc in docs], toxic, step), 1)
        return counts.ravel()

    def calibrate(self, counts: np.ndarray) -> None:
        """For each language the cut with fewest errors, in the middle of its gap.

        Languages with few labelled texts of either class use the common cut.
        """
        def cut(clean: np.ndarray, toxic: np.ndarray) -> float:
            found = np.flatnonzero(clean + toxic)
            value, clean, toxic = STEPS[found], clean[found], toxic[found]
            wrong = np.concatenate(([0], np.cumsum(toxic))) + clean.sum() - np.concatenate(([0], np.cumsum(clean)))
            best = np.flatnonzero(wrong == wrong.min())
            k = int(best[len(best) // 2])
            return float((value[max(k - 1, 0)] + value[min(k, len(value) - 1)]) / 2)
        counts = counts.reshape(-1, 2, len(STEPS))
        common = cut(*counts.sum(0))
        self.shift = np.array([cut(*own) if own.sum(1).min() >= 20 else common for own in counts])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each whole text; 0.5 and up is toxic.

        A model that has seen one label only gives that label, and one without labels 0.
        """
        if self.constant:
            return np.full(len(texts), self.only)
        raw = np.array([self._raw(d) - self.shift[d.language] for d in read_words(texts)])
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _summed(rows: DataFrame, make: Callable[[Iterator[tuple[list[_Words], np.ndarray]]], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``make`` returns in each task, from blocks of its texts (text, y) and labels.

    Arrays are added up piece by piece in tasks, so that only the sum reaches the caller.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = ((list(read_words(block["text"].to_pylist())), block["y"].to_numpy()) for block in row_blocks(batches, "text", BLOCK_BYTES))
        task = TaskContext.get().partitionId()
        for number, piece in enumerate(np.array_split(make(blocks), PIECES)):
            yield pa.RecordBatch.from_pydict({"piece": pa.array([number], pa.int32()), "task": pa.array([task], pa.int32()),
                                              "numbers": pa.array([piece.astype(np.float32).tobytes()], pa.binary())})

    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        arrays = [np.frombuffer(piece, dtype=np.float32) for piece in pieces.sort_values("task")["numbers"]]
        return pd.DataFrame({"piece": pieces["piece"][:1], "numbers": [np.sum(arrays, axis=0, dtype=np.float64).tobytes()]})

    # As many tasks as run at once: more of them would only give more arrays to add up.
    spread = rows.select("text", F.col("y").cast("long").alias("y")).coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    pieces = spread.mapInArrow(run, "piece int, task int, numbers binary").groupBy("piece").applyInPandas(add, "piece int, numbers binary")
    return np.concatenate([np.frombuffer(row["numbers"]) for row in sorted(pieces.collect(), key=lambda row: row["piece"])])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from all texts whose label is 0 or 1.

    Each task learns from its own texts, starting with the word counts of all,
    and the weights of the tasks are averaged.  A fifth of the texts is kept
    for the thresholds.
    """
    ship_code(docs.sparkSession)
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("y"))
    held = F.pmod(F.xxhash64("id", "text"), F.lit(5)) == 0
    # Labels can be as many as the texts, so they are never sent whole to every task.
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(marked.hint("merge"), "id")
                       .select("text", "y", held.alias("held")), "labelled-texts")
    found = [row["y"] for row in rows.select("y").distinct().collect()]
    model = ToxicityModel([], [])
    if len(found) < 2:
        model.only = float(max(found, default=0))
        return model

    def count(blocks):
        return sum((text_counts(*block) for block in blocks), np.zeros(2 + 4 * BUCKETS))

    def learn(blocks):
        """The change of the weights times the number of texts, and that number."""
        before, texts = model.weights(), 0
        for docs, toxic in blocks:
            model.learn(docs, toxic)
            texts += len(docs)
        return np.append((model.weights() - before) * texts, texts)

    def count_scores(blocks):
        return sum((model.score_counts(*block) for block in blocks), np.zeros((len(FUNCTION_WORDS) + 1) * 2 * len(STEPS)))

    train = rows.where("NOT held")
    model.start(_summed(train, count))
    change = _summed(train, learn)
    model.set_weights(model.weights() + change[:-1] / max(change[-1], 1))
    model.project()
    counts = _summed(rows.where("held"), count_scores)
    model.calibrate(counts if both_labels(counts) else _summed(rows, count_scores))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text."""
    shared = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.score(texts.tolist()), dtype="float64")
    return score(text)


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document; a fifth of the ids is held out of the fitting."""
    ship_code(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
