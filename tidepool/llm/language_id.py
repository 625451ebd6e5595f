"""Language identification with error-correcting output codes.

Each language has a codeword; one binary classifier per bit predicts it from
hashed character n-grams.  A text gets the language whose codeword has the
smallest loss, each bit weighted by how reliable its classifier is, so single
wrong bits are outvoted.  A second language that fits nearly as well marks the
answer as ambiguous.

Texts that are null or hold no letter are ``und`` with score 0.  The models are
fitted on a bounded sample of labelled texts; every text is read whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.llm.textarrays import letter_mask, lowered_buffers
from tidepool.session import ship_code

SAMPLE_PER_LANGUAGE = 400
BINS = 1 << 14
AMBIGUOUS_BELOW = 0.75
UNKNOWN = "und"


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 per language, far apart from each other.

    Up to 5 languages take every different split; more take the random code
    with the largest smallest distance out of 200 draws.
    """
    if languages <= 5:
        splits = [[1] + [1 if (k >> i) & 1 else -1 for i in range(languages - 1)] for k in range(2 ** (languages - 1) - 1)]
        return np.array(splits or [[1] * languages], dtype=np.float32).T.reshape(languages, -1)
    rng, best, gap = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], size=(languages, 10 + 5 * int(np.log2(languages)))).astype(np.float32)
        apart = (code[:, None] != code[None]).sum(-1) + 10**6 * np.eye(languages, dtype=int)
        if apart.min() > gap and (np.abs(code.sum(0)) < languages).all():
            best, gap = code, apart.min()
    return best


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the 3-byte and 4-byte grams that start at each position; non-letters count as one blank."""
    x = np.where(letter_mask(data), data, 32).astype(np.uint32)
    x = np.concatenate((x, np.full(3, 32, dtype=np.uint32)))
    three = x[:-3] * np.uint32(0x9E3779B1) + x[1:-2] * np.uint32(0x85EBCA77) + x[2:-1] * np.uint32(0xC2B2AE3D)
    four = three * np.uint32(5) + x[3:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - 14)
    mixed = lambda h: ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> shift
    return mixed(three), mixed(four)


def _profile(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode() + b" ", dtype=np.uint8)
    counts = sum(np.bincount(g, minlength=BINS) for g in _grams(data)).astype(np.float32)
    return counts / np.sqrt((counts ** 2).sum())


def training_profiles(text: str) -> np.ndarray:
    """Shares of n-grams in the whole text and in its beginning, since short texts must be told apart as well."""
    return np.stack((_profile(text), _profile(text[:60])))


class LanguageModel:
    """Binary n-gram classifiers for the bits of the languages' codewords."""

    def __init__(self, texts: list[str], labels: list[str]):
        self._fit(np.array([training_profiles(text) for text in texts]), labels)

    @classmethod
    def from_profiles(cls, profiles: np.ndarray, labels: list[str]) -> LanguageModel:
        """A model of texts of which only the :func:`training_profiles` are at hand."""
        model = cls.__new__(cls)
        model._fit(profiles, labels)
        return model

    def _fit(self, profiles: np.ndarray, labels: list[str]) -> None:
        self.languages = sorted(set(labels))
        if not self.languages:
            return
        self.code = codewords(len(self.languages))
        target = np.repeat([self.languages.index(label) for label in labels], 2)
        x, y = profiles.reshape(-1, BINS), self.code[target]
        self.weights = np.zeros((BINS, self.code.shape[1]), dtype=np.float32)
        self.bias = np.zeros(self.code.shape[1], dtype=np.float32)
        share = (1 / np.bincount(target, minlength=len(self.languages)))[target, None].astype(np.float32)
        momentum = np.zeros_like(self.weights)
        for _ in range(60):  # logistic regression on each bit, languages weighted alike
            slope = -y / (1 + np.exp(np.clip(y * (x @ self.weights + self.bias), -30, 30))) * share / len(self.languages)
            momentum = 0.9 * momentum + x.T @ slope + 1e-6 * self.weights
            self.weights -= 20 * momentum
            self.bias -= slope.sum(0)
        right = (np.sign(x @ self.weights + self.bias) == y).mean(0)
        self.trust = np.maximum(right - 0.5, 0.01) / np.maximum(right - 0.5, 0.01).sum()

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """lang_pred, score (0 to 1) and ambiguous for each text."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if self.languages:
            for first, data, starts in lowered_buffers(texts):
                three, four = _grams(data)
                stops = np.append(starts[1:], len(data))
                for number, (start, stop) in enumerate(zip(starts, stops), first):
                    if not any(map(str.isalpha, texts[number] or "")):
                        continue
                    counts = (np.bincount(three[start:stop], minlength=BINS) + np.bincount(four[start:stop], minlength=BINS)).astype(np.float32)
                    bits = counts @ self.weights / np.sqrt(counts @ counts) + self.bias
                    loss = np.log1p(np.exp(-np.clip(self.code * bits, -30, 30))) @ self.trust
                    near = np.exp(-8 * (loss - loss.min()))
                    best[number], score[number] = int(loss.argmin()), 1 / near.sum()
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        return pd.DataFrame({"lang_pred": names[best], "score": score, "ambiguous": (best >= 0) & (score < AMBIGUOUS_BELOW)})


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, those with the smallest hashes.

    Each language is counted first, so a share of its rows close to the bound
    is read.  Texts are counted whole in tasks, and only their n-gram counts,
    of bounded size, are collected.
    """
    ship_code(labelled.sparkSession)
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(F.trim(F.col(text_col))) > 0)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    chosen = None
    for lang, count in sorted(counts.items()):
        # About twice the bound in expectation; the limit below makes it exact.
        top = min(int(2**64 * min(1.0, 2 * per_language / count)) - 2**63, 2**63 - 1)
        part = (F.col("lang") == lang) & (F.col("h") <= top)
        chosen = part if chosen is None else chosen | part

    @F.pandas_udf("bins binary, shares binary")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        held = []
        for text in texts:
            shares = training_profiles(text).ravel()
            bins = np.flatnonzero(shares).astype(np.int32)
            held.append((bins.tobytes(), shares[bins].tobytes()))
        return pd.DataFrame(held, columns=["bins", "shares"])

    sample = (rows.where(chosen).select("lang", "h", sparse("text").alias("grams")).orderBy("h", "lang", "grams.bins")
              .limit(2 * per_language * len(counts)).collect() if counts else [])
    kept, seen = [], dict.fromkeys(counts, 0)
    for row in sample:
        if seen[row["lang"]] < per_language:
            seen[row["lang"]] += 1
            kept.append(row)
    profiles = np.zeros((len(kept), 2 * BINS), dtype=np.float32)
    for profile, row in zip(profiles, kept):
        profile[np.frombuffer(row["grams"]["bins"], np.int32)] = np.frombuffer(row["grams"]["shares"], np.float32)
    return LanguageModel.from_profiles(profiles, [row["lang"] for row in kept])


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct column with lang_pred, score and ambiguous."""
    shared = model

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.predict(texts.tolist())
    return predict(text)


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the fitting."""
    ship_code(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
