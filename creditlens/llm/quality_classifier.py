"""An ordinal classifier of document quality.

Ratings have an order: harmful (0), poor (1), good (2). One weight per hashed
text feature gives a document a score, and ordered thresholds cut the score into
grades, so all grades share what the words say. The model returns the expected
grade and the probability of the top grade, by which documents are selected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import WordValues, distinct, held

BUCKETS = 2**18
#: The model is fitted on at most this many rated documents, chosen by a hash of
#: their id.
MOST_RATED = 8000
LETTERS = re.compile(r"[\W_]+")


def _bucket(feature: str) -> int:
    return xxhash.xxh3_64_intdigest(feature.encode("utf-8", "surrogatepass")) % BUCKETS


def _word_features(word: str) -> bytes:
    """The word's letters in lower case, its first five and seven letters (it may
    be a compound), and its other characters with its case."""
    core = LETTERS.sub("", word)
    kind = "upper" if core.isupper() and len(core) > 1 else "word" if core else "none"
    low = core.lower()
    return np.array([_bucket(low), _bucket(f"{low[:5]}-"), _bucket(f"{low[:7]}-"),
                     _bucket(f"{kind} {LETTERS.findall(word)}")], np.uint32).tobytes()


def _features() -> WordValues:
    return WordValues(_word_features)


def features(text: str) -> np.ndarray:
    """The distinct feature buckets of a text: words, the marks on them, how
    common each mark is, and how often words repeat."""
    words = text.split()
    if not words:
        return np.array([], np.uint32)
    found = np.frombuffer(b"".join(map(held(_features).__getitem__, words)), np.uint32).reshape(-1, 4)
    marks, counts = np.unique(found[:, 3], return_counts=True)
    shares = [_bucket(f"mark {m} {int(10 * n / len(words))}") for m, n in zip(marks.tolist(), counts.tolist()) if 10 * n >= len(words)]
    own = distinct(found[:, 0])
    repeat = _bucket(f"repeat {int(2 * math.log2(len(words) / len(own)))}")
    return distinct(np.concatenate([own, found[:, 1], found[:, 2], marks, np.array([*shares, repeat], np.uint32)]))


@dataclass
class OrdinalModel:
    """P(grade > j) = logistic(score - thresholds[j])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: list[np.ndarray]) -> np.ndarray:
        """For each row of features, the probability of more than each grade but
        the top one."""
        score = np.array([self.weights[x].sum() for x in rows])
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 300, shrink: float = 0.0005, seen: int = 4) -> OrdinalModel:
    """Fits the weights and thresholds by gradient steps on the likelihood.
    Features of fewer than `seen` documents keep weight 0."""
    documents = np.zeros(BUCKETS, np.int64)
    for x in rows:
        documents[x] += 1
    own = np.flatnonzero(documents >= seen)
    place = np.full(BUCKETS, -1, np.int32)
    place[own] = np.arange(len(own))
    rows = [found[found >= 0] for found in (place[x] for x in rows)]
    feature, owner = np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in rows])
    top = int(grades.max(initial=1))
    rank = np.array([(grades > j).mean() for j in range(top)]).clip(0.001, 0.999)
    w, cuts = np.zeros(len(own)), np.sort(-np.log(rank / (1 - rank)))
    step = [np.zeros(len(own) + top), np.zeros(len(own) + top)]
    reached = np.arange(-1, top + 1)
    for i in range(1, rounds + 1):
        score = np.bincount(owner, w[feature], len(rows))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        above = 1 / (1 + np.exp(np.clip(edges - score[:, None], -40, 40)))
        above[:, 0], above[:, -1] = 1, 0
        at = np.arange(len(rows))
        low, high = above[at, grades], above[at, grades + 1]
        slope = 1 - low - high  # of the log-likelihood by the score
        spread = np.maximum(low - high, 1e-9)
        by_cut = np.array([(((grades == j) * high * (1 - high)) - ((grades == j + 1) * low * (1 - low))) @ (1 / spread)
                           for j in range(top)])
        gradient = np.concatenate([np.bincount(feature, slope[owner], len(own)), by_cut]) / len(rows)
        gradient[: len(own)] -= shrink * w
        step = [0.9 * step[0] + 0.1 * gradient, 0.99 * step[1] + 0.01 * gradient**2]
        move = 0.1 * (step[0] / (1 - 0.9**i)) / (np.sqrt(step[1] / (1 - 0.99**i)) + 1e-8)
        w, cuts = w + move[: len(own)], np.sort(cuts + move[len(own) :])
    weights = np.zeros(BUCKETS, np.float32)
    weights[own] = w
    return OrdinalModel(weights, cuts)


def train_quality_model(documents: DataFrame, labels: DataFrame, most: int = MOST_RATED) -> OrdinalModel:
    """Fits the model on at most `most` rated documents.

    `labels` has doc_id, quality (0 or 1) and toxic (0 or 1); rows with a null are
    ignored. The grade is 0 for toxic documents, else 1 + quality.
    """
    rated = labels.dropna(subset=["doc_id", "quality", "toxic"]).select(
        "doc_id", F.when(F.col("toxic") > 0, 0).otherwise(1 + F.col("quality")).cast("int").alias("grade"))
    # At most `most` rows of two numbers.
    rated = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most))
    read = F.pandas_udf(lambda texts: texts.fillna("").map(lambda x: features(x).tobytes()), "binary")
    found = documents.select("doc_id", "text").join(rated, "doc_id").select("grade", read("text").alias("x")).collect()
    if not found:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.zeros(2))
    return fit([np.frombuffer(r["x"], np.uint32) for r in found], np.array([r["grade"] for r in found]))


def grade(model: OrdinalModel, text: Column) -> Column:
    """The expected grade of a text and the probability of the top grade. A
    text without words gets 0 for both."""

    @F.pandas_udf("expected_grade double, tail_probability double")
    def read(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            # One text at a time, as the features of a whole batch take as much memory as its texts.
            above = np.array([model.above([x])[0] * (len(x) > 0) for x in (features(text or "") for text in texts)])
            above = above.reshape(-1, len(model.thresholds))
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "tail_probability": above[:, -1]})

    return read(text)


def grade_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Grades every document by a model of the rated ones.

    Returns the columns of `documents` and `grade`, a structure of
    expected_grade (0 to 2), tail_probability (of the top grade) and kept (that
    probability is at least `least`). A column named grade is replaced. Null,
    empty and blank texts get 0 and aren't kept. Without any usable rating every
    other document gets the same neutral grade and is kept.
    """
    graded = documents.withColumn("grade", grade(train_quality_model(documents, labels), F.col("text")))
    return graded.withColumn("grade", F.col("grade").withField("kept", F.col("grade.tail_probability") >= least))
