"""N-best segmentation of texts into the pieces of a public vocabulary.

A forward Viterbi pass gives every position of a text's piece lattice the score of
the best way to reach it. These scores are exact heuristics for a backward A* search
from the end, which therefore meets the segmentations in order of their score.

No piece reaches from a word into the blank behind it, so every path of the
lattice passes between words: words are searched one by one, each distinct word
once, and the best segmentations of a text combine those of its words.
"""

from __future__ import annotations

import heapq
import math
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import WordValues, byte_lengths, held, slices

BLANK = "▁"
SEGMENTS = ("doc_id long, n_pieces long, score double, ids array<int>, runners_up array<double>, "
            "changes array<array<struct<start:int,length:int,ids:array<int>>>>, round_trip boolean")
CHANGES = pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))


class PieceLattice:
    """The pieces of a vocabulary with their log-probabilities.

    A unigram vocabulary states them. The scores of a byte-pair vocabulary are only
    the order of its merges; there a piece's probability falls with its place, by
    Zipf's law. Characters without a piece are spelled in byte pieces.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        if all(x == int(x) for x in scores):
            total = math.log(sum(1 / n for n in range(1, len(plain) + 1)))
            scores = [-math.log(n) - total for n in range(1, len(plain) + 1)]
        self.pieces = {self.text[i]: ((i,), score, len(self.text[i])) for i, score in zip(plain, scores)}
        # By its next letter, each beginning of a piece leads to longer ones and to
        # the piece that it is itself, if any.
        self.root = {}
        for text, piece in self.pieces.items():
            branch = self.root
            for letter in text:
                node = branch.setdefault(letter, [{}, None])
                branch = node[0]
            node[1] = piece
        self.longest = max(map(len, self.pieces))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.least = min(scores) - 10
        if any(BLANK in x.lstrip(BLANK) for x in self.pieces):
            raise ValueError("the vocabulary has pieces that reach over a blank between words")
        self.spelled = {b: i for i, b in enumerate(self.bytes)}

    def _spelled(self, letter: str) -> tuple[tuple[int, ...], float, int]:
        """A letter without a piece, as byte pieces."""
        spelled = letter.encode("utf-8", "surrogatepass")
        return tuple(self.bytes[b] for b in spelled), self.least * len(spelled), 1

    def ending(self, text: str, end: int) -> Iterator[tuple[int, tuple[int, ...], float]]:
        """The pieces that end at a position: start, ids and score."""
        for start in range(max(0, end - self.longest), end):
            if piece := self.pieces.get(text[start:end]):
                yield start, *piece[:2]
        if text[end - 1] not in self.pieces:
            yield end - 1, *self._spelled(text[end - 1])[:2]

    def reach(self, text: str) -> tuple[list[float], list[float], list[tuple]]:
        """Viterbi: for each position the score of the best way to it, of the best
        way with another last piece, and the ids, score and length of the best last
        piece."""
        size, root, pieces = len(text), self.root, self.pieces
        best, second, last = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [()] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            here, branch = best[start], root
            for end in range(start, size):
                node = branch.get(text[end])
                if not node:
                    break
                branch, piece = node
                if piece:
                    score, end = here + piece[1], end + 1
                    if score > best[end]:
                        second[end], best[end], last[end] = best[end], score, piece
                    elif score > second[end]:
                        second[end] = score
            if text[start] not in pieces:
                piece = self._spelled(text[start])
                score, end = here + piece[1], start + 1
                if score > best[end]:
                    second[end], best[end], last[end] = best[end], score, piece
                elif score > second[end]:
                    second[end] = score
        return best, second, last

    def n_best(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The `n` best segmentations with their scores, best first."""
        best = self.reach(text)[0]
        # A path is its first piece and the number of the path behind it. Of equally
        # good paths the longest goes on first.
        found, paths = [], [((), 0)]
        waiting = [(-round(best[-1], 6), len(text), 0, 0.0)]
        while waiting and len(found) < n:
            _, end, path, behind = heapq.heappop(waiting)
            if not end:
                parts = []
                while path:
                    ids, path = paths[path]
                    parts += ids
                found.append((behind, tuple(parts)))
                continue
            for start, ids, own in self.ending(text, end):
                heapq.heappush(waiting, (-round(best[start] + own + behind, 6), start, len(paths), own + behind))
                paths.append((ids, path))
        return sorted(found, key=lambda x: -x[0])

    def decode(self, ids: list[int]) -> str:
        """The text of some pieces, without the blank that every text begins with."""
        parts = [bytes([self.spelled[i]]) if i in self.spelled else self.text[i].encode() for i in ids]
        return b"".join(parts).decode("utf-8", "replace").replace(BLANK, " ").removeprefix(" ")


class Segmenter:
    """The best segmentations of whole texts."""

    def __init__(self, path: str, n: int):
        self.lattice, self.n = PieceLattice(path), n
        self.words = WordValues(self._word, 600_000)
        self.others = WordValues(self._next, 100_000)

    def _word(self, word: str) -> tuple[bytes, float, float, bool]:
        """Ids, score, how much worse the second best is, and whether the ids give
        the word again."""
        best, second, last = self.lattice.reach(word)
        parts, end, gap = [], len(word), math.inf
        while end:
            gap = min(gap, best[end] - second[end])
            ids, _, length = last[end]
            parts.append(ids)
            end -= length
        ids = [i for part in reversed(parts) for i in part]
        exact = "".join(map(self.lattice.text.__getitem__, ids)) == word or (
            self.lattice.decode(ids) == word.replace(BLANK, " ").removeprefix(" "))
        return array("i", ids).tobytes(), best[-1], gap, exact

    def _next(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """How much worse than the best each of the next segmentations is, and its ids."""
        best = tuple(array("i", self.words[word][0]))
        found = self.lattice.n_best(word, self.n)
        # Of equally good ones either can come first.
        same = next((i for i, (_, ids) in enumerate(found) if ids == best), 0)
        return [(found[0][0] - score, ids) for i, (score, ids) in enumerate(found) if i != same]

    def __call__(self, text: str) -> tuple[bytes, float, list[float], list[list[tuple]], bool]:
        """Ids of the best segmentation, its score, the scores of the next ones, what
        each of these changes in the ids (start, length, new ids), and whether the ids
        give the text again."""
        words = split_words(text)
        if not words:
            return b"", 0.0, [], [], True
        known = list(map(self.words.__getitem__, words))
        ids, scores, gaps, exact = zip(*known)
        score = math.fsum(scores)
        # Only the words with the smallest gaps can differ in the next ones.
        near = heapq.nsmallest(self.n - 1, range(len(words)), key=gaps.__getitem__)
        ways = [(0.0, ())]
        for i in near:
            others = self.others[words[i]]
            ways = heapq.nsmallest(self.n, (
                way for gap, changed in ways for way in ((gap, changed), *((gap + more, (*changed, (i, new))) for more, new in others))))
        places = {i: (sum(map(len, ids[:i])) // 4, len(ids[i]) // 4) for i in near}
        changes = [[(*places[i], new) for i, new in sorted(changed)] for _, changed in ways[1:]]
        return b"".join(ids), score, [score - gap for gap, _ in ways[1:]], changes, all(exact) and BLANK not in text


def split_words(text: str) -> list[str]:
    """Cuts a text before the blanks that follow another character."""
    if not text:
        return []
    if "  " in text or text[0] == " ":
        words, marked = [], BLANK + text.replace(" ", BLANK)
        start = 0
        while (end := marked.find(BLANK, start + len(marked[start:]) - len(marked[start:].lstrip(BLANK)))) > 0:
            words.append(marked[start:end])
            start = end
        return [*words, marked[start:]]
    return [BLANK + x for x in text.split(" ")]


def _segments(path: str, n: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = held(Segmenter, path, n)
        for batch in batches:
            for start, stop in slices(byte_lengths(batch.column(1)), 8_000_000):
                ids, scores, others, changes, exact = zip(*(segment(x or "") for x in batch.column(1)[start:stop].to_pylist()))
                sizes = np.array([len(x) // 4 for x in ids])
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[start:stop], pa.array(sizes), pa.array(scores, pa.float64()),
                    pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)),
                    pa.array(others, pa.list_(pa.float64())), pa.array(changes, CHANGES), pa.array(exact, pa.bool_()),
                ], names=[x.split()[0] for x in SEGMENTS.split(", ")])

    return read


def segment_documents(documents: DataFrame, vocabulary: str | None = None, n: int = 4) -> DataFrame:
    """The `n` best segmentations of every document.

    `documents` has doc_id and text; other columns are ignored. `vocabulary` is a
    SentencePiece model file (by default piece_bpe_32k.model in the folder named by
    TOKENIZER_DIR). Returns one row per row: doc_id, n_pieces, score (a
    log-probability), ids, runners_up (the scores of the 2nd to `n`th best
    segmentation, as far as there are so many), changes (for each of these, the runs
    of `ids` that it replaces: start, length and the new ids) and round_trip (whether the ids
    decode to the text; not so for texts that hold the mark for blanks itself).

    Null and empty texts have no pieces and score 0.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_segments(vocabulary, n), SEGMENTS)


def decode_documents(segments: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The texts (doc_id, text) of segmented documents (doc_id, ids)."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = held(Segmenter, vocabulary, 1).lattice
        for batch in batches:
            texts = [lattice.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return segments.select("doc_id", "ids").mapInArrow(read, "doc_id long, text string")
