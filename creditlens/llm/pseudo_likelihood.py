"""Document scores by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it. The sum
of the log-probabilities it gives to a document's words scores the document: text
that is unlike the corpus scores low. Words are the leaves of a tree with two levels:
the network chooses a group of words, then a word in it. It begins with the words'
frequencies in the whole corpus and learns what the neighbours add.

Less frequent words share leaves. There a word's probability is that of the leaf
times the word's part of all words on it, so rare and unseen words score low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import byte_lengths, slices, word_hashes

GROUP, WIDTH = 64, 24
LEAVES = GROUP**2
#: The last leaves of the tree hold the words outside the vocabulary, by hash.
RARE = 64
VOCABULARY = LEAVES - RARE
SIDES = (-2, -1, 1, 2)
#: Scores start as logarithms of shares; a sum of their powers stays a short float.
HIGHEST, ONES = 80, np.ones(GROUP, np.float32)
BATCH, LEAST_STEPS = 4096, 150
#: Tasks look up the counts of so many rare words themselves; a join has the others.
KNOWN = 2**18
#: What every word's count, and that of unseen words, is raised by.
UNSEEN = 0.5


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values of each."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # short integers have a fast sort
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    # As complex numbers, two values are added at once.
    return rows[first], np.add.reduceat(values.take(order, axis=0).view(np.complex64), first).view(np.float32)


@dataclass
class WindowNetwork:
    """near: what each word adds to the hidden layer from each side (the last row is
    for places outside the text). groups, leaves: weights of the groups and of the
    leaves in each, the last column without input. words: sorted hashes of the
    vocabulary; places: their leaves."""

    words: np.ndarray
    places: np.ndarray
    near: np.ndarray
    groups: np.ndarray
    leaves: np.ndarray

    @classmethod
    def from_counts(cls, words: np.ndarray, counts: np.ndarray, rest: np.ndarray) -> WindowNetwork:
        """A network that predicts by frequency alone. `words` are hashes, most
        frequent first; `rest` is how often the words on each shared leaf occur."""
        often = np.full(LEAVES, 0.5)
        often[: len(words)] += counts
        often[VOCABULARY:] += rest
        often = often.reshape(GROUP, GROUP)
        random = np.random.default_rng(0)
        leaves = random.normal(0, 0.05, (GROUP, GROUP, WIDTH + 1)).astype(np.float32)
        groups = random.normal(0, 0.05, (GROUP, WIDTH + 1)).astype(np.float32)
        group = often.sum(axis=1)
        leaves[:, :, -1], groups[:, -1] = np.log(often / group[:, None]), np.log(group / group.sum())
        near = random.normal(0, 0.3, (len(SIDES), LEAVES + 1, WIDTH)).astype(np.float32)
        order = np.argsort(words)
        return cls(words[order], order.astype(np.int64), near, groups, leaves)

    def weights(self) -> list[np.ndarray]:
        return [self.near, self.groups, self.leaves]

    def with_weights(self, weights: list[np.ndarray]) -> WindowNetwork:
        return WindowNetwork(self.words, self.places, *weights)

    def leaf_of(self, hashes: np.ndarray) -> np.ndarray:
        rare = VOCABULARY + (hashes % np.uint64(RARE)).astype(np.int64)
        if not len(self.words):
            return rare
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.places[at], rare)

    def _hidden(self, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], tuple, np.ndarray, list[tuple[int, slice]]]:
        """Puts places in the order of their words' groups. Returns them, the words on
        each side, the right groups and leaves, the hidden layer with a column of
        ones, and the rows of each group."""
        group = text[at] // GROUP
        order = np.argsort(group.astype(np.uint8), kind="stable")
        at, group = at[order], group[order]
        beside = [text[at + side] for side in SIDES]
        hidden = np.ones((len(at), WIDTH + 1), np.float32)
        hidden[:, :-1] = np.tanh(sum(near.take(words, axis=0) for near, words in zip(self.near, beside)))
        ends = np.searchsorted(group, np.arange(GROUP + 1)).tolist()
        inner = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        return at, beside, (group, text[at] % GROUP), hidden, inner

    def _scores(self, hidden: np.ndarray, inner: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray]:
        """The scores of all groups, and of all leaves in each row's own group."""
        groups, leaves = hidden @ self.groups.T, np.empty((len(hidden), GROUP), np.float32)
        for group, rows in inner:
            np.matmul(hidden[rows], self.leaves[group].T, out=leaves[rows])
        return np.minimum(groups, HIGHEST, out=groups), np.minimum(leaves, HIGHEST, out=leaves)

    def log_probabilities(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the words of `text` at some places, given their neighbours."""
        found = np.zeros(len(text))
        for start in range(0, len(at), BATCH):
            part, _, choices, hidden, inner = self._hidden(text, at[start : start + BATCH])
            each = np.arange(len(part))
            for scores, right in zip(self._scores(hidden, inner), choices):
                found[part] += scores[each, right] - np.log(np.exp(scores, out=scores) @ ONES)
        return found[at]

    def train(self, text: np.ndarray, at: np.ndarray, seen: list[np.ndarray], rate: float = 0.1) -> None:
        """One step up the likelihood of the words at some places. `seen` adds up the
        squared gradients, which scale each weight's step."""
        at, beside, choices, hidden, inner = self._hidden(text, at)
        misses, each = self._scores(hidden, inner), np.arange(len(at))
        for miss, right in zip(misses, choices):
            np.exp(miss, out=miss)
            miss *= (-1 / (miss @ ONES))[:, None]
            miss[each, right] += 1
        by_group, by_leaf = misses
        back, slopes = by_group @ self.groups[:, :-1], np.zeros_like(self.leaves)
        for group, rows in inner:
            back[rows] += by_leaf[rows] @ self.leaves[group, :, :-1]
            np.matmul(by_leaf[rows].T, hidden[rows], out=slopes[group])
        for weights, slope, total in ((self.groups, by_group.T @ hidden, seen[1]), (self.leaves, slopes, seen[2])):
            total += slope**2
            weights += rate * slope / np.sqrt(total + 1)
        back *= 1 - hidden[:, :-1] ** 2
        for near, seen_near, words in zip(self.near, seen[0], beside):
            rows, slope = _sums(words, back)
            seen_near[rows] = total = seen_near.take(rows, axis=0) + slope**2
            near[rows] += rate * slope / np.sqrt(total + 1)


@dataclass
class RareWords:
    """words: sorted hashes of the more frequent words outside the vocabulary, with
    their counts. totals: of all words on each shared leaf, unseen ones included."""

    words: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def log_shares(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm of each word's part of its leaf, and which words are not in
        `words`; these count as unseen."""
        counts = np.zeros(len(hashes))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            counts = np.where(self.words[at] == hashes, self.counts[at], 0)
        return np.log((counts + UNSEEN) / self.totals[(hashes % np.uint64(RARE)).astype(np.int64)]), counts == 0


@dataclass
class CorpusModel:
    """others: the words (word, n) that are neither in the network's vocabulary nor
    in `rare`; as many as the corpus has, so they stay in Spark."""

    network: WindowNetwork
    rare: RareWords
    others: DataFrame


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one after the other with gaps between them, the places of their words,
    and the text of each place."""
    gap = np.full(max(SIDES), LEAVES)
    joined = np.concatenate([gap, *(x for text in texts for x in (text, gap))]).astype(np.int16)  # stays in fast memory
    return joined, np.flatnonzero(joined < LEAVES), np.repeat(np.arange(len(texts)), [len(x) for x in texts])


def _hashed(documents: DataFrame) -> DataFrame:
    """doc_id and the hashes of the text's words, 8 bytes each. Kept, since every
    later step reads them and splitting the texts costs more than reading."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(byte_lengths(batch.column(1)), 4_000_000):
                part = batch.slice(start, stop - start)
                words = [word_hashes((x or "").lower().split()).tobytes() for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words, pa.binary())], names=["doc_id", "words"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, words binary").checkpoint()


def _word_lists(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for start, stop in slices(byte_lengths(batch.column(column)), 6_000_000):
            part = batch.slice(start, stop - start)
            yield part, [np.frombuffer(x, np.uint64) for x in part.column(column).to_pylist()]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _word_lists(batches, 0):
        words, counts = np.unique(np.concatenate(texts), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _rare_words(rare: DataFrame) -> tuple[np.ndarray, RareWords, DataFrame]:
    """How often the words on each shared leaf occur, the counts that tasks look up,
    and the other words."""
    sums, totals = np.zeros(RARE), np.full(RARE, UNSEEN)
    for leaf, n, words in rare.groupBy(F.col("word").bitwiseAND(RARE - 1)).agg(F.sum("n"), F.count("*")).collect():
        sums[leaf] = n
        totals[leaf] += n + UNSEEN * words
    least, room = 2**62, KNOWN
    for n, words in sorted(rare.groupBy("n").agg(F.count("*")).collect(), reverse=True):
        room -= words
        if room < 0:
            break
        least = n
    known = rare.where(F.col("n") >= least).select("word", "n").toArrow()
    words = known.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return sums, RareWords(words[order], known.column("n").to_numpy()[order], totals), rare.where(F.col("n") < least)


def train_model(documents: DataFrame) -> CorpusModel:
    """Trains the network on the texts of all documents.

    Word counts cover every word. Then each task trains the same network with all
    words of its documents, and the mean of their weights is the result. What
    reaches the driver is bounded, whatever the corpus.
    """
    return _train(_hashed(documents))


def _train(hashed: DataFrame) -> CorpusModel:
    texts = hashed.select("words")
    counts = texts.mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    after = (F.col("n") < top[-1]["n"]) | ((F.col("n") == top[-1]["n"]) & (F.col("word") > top[-1]["word"])) if top else F.lit(False)
    rest, rare, others = _rare_words(counts.where(after))
    network = WindowNetwork.from_counts(
        np.array([r["word"] for r in top], np.int64).view(np.uint64), np.array([r["n"] for r in top], np.int64), rest)
    if not top:
        return CorpusModel(network, rare, others)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = network.with_weights([x.copy() for x in network.weights()])
        seen, steps = [np.zeros_like(x) for x in own.weights()], 0
        random, trained = np.random.default_rng(1), 0
        for _, lists in _word_lists(batches, 0):
            joined, at, _ = _joined([own.leaf_of(x) for x in lists])
            if not len(at):
                continue
            trained += len(at)
            while True:
                random.shuffle(at)
                for start in range(0, len(at), BATCH):
                    own.train(joined, at[start : start + BATCH], seen)
                    steps += 1
                if steps >= LEAST_STEPS:
                    break
        if trained:
            weights = np.concatenate([*(x.ravel() for x in own.weights()), [1]]) * np.float32(trained)
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], names=["weights"])

    learned = texts.mapInArrow(learn, "weights binary").rdd.map(lambda r: np.frombuffer(r[0], np.float32).astype(float))
    # In four steps, so that few sums reach the driver even from very many tasks.
    weights = learned.treeReduce(np.add, depth=4)
    weights = (weights[:-1] / weights[-1]).astype(np.float32)
    parts = np.split(weights, np.cumsum([x.size for x in network.weights()])[:-1])
    return CorpusModel(network.with_weights([x.reshape(y.shape) for x, y in zip(parts, network.weights())]), rare, others)


def score_documents(documents: DataFrame, model: CorpusModel | None = None) -> DataFrame:
    """The pseudo-likelihood of every document.

    `documents` has doc_id and text; other columns are ignored. Without a
    `model`, one is trained on the same documents. Returns one row per row:
    doc_id, n_words, log_likelihood (summed over all words) and mean_log_likelihood.
    Null, empty and blank texts have no words, a sum of 0 and no mean.
    """
    hashed = _hashed(documents)
    model = model or _train(hashed)
    shared = documents.sparkSession.sparkContext.broadcast((model.network, model.rare))  # of a bounded size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, rare = shared.value
        for part, texts in _word_lists(batches, 1):
            joined, at, owner = _joined([network.leaf_of(x) for x in texts])
            sums = np.bincount(owner, network.log_probabilities(joined, at), len(texts))
            grouped = joined[at] >= VOCABULARY
            hashes, owner = np.concatenate(texts)[grouped], owner[grouped]
            shares, other = rare.log_shares(hashes)
            sums += np.bincount(owner, shares, len(texts))
            ends = np.cumsum([0, *np.bincount(owner[other], minlength=len(texts))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(x) for x in texts], pa.int64()), pa.array(sums),
                pa.ListArray.from_arrays(ends, hashes[other].view(np.int64)),
            ], names=["doc_id", "n_words", "score", "others"])

    found = hashed.mapInArrow(
        score, "doc_id long, n_words long, score double, others array<long>").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    # The scores take these words for unseen ones; their counts raise them.
    raised = found.select("row", F.explode("others").alias("word")).join(model.others, "word").groupBy("row").agg(
        F.sum(F.log1p(F.col("n") / UNSEEN)).alias("more"))
    return found.join(raised, "row", "left").select(
        "doc_id", "n_words", (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood")).withColumn(
        "mean_log_likelihood", F.expr("log_likelihood / nullif(n_words, 0)"))
