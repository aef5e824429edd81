"""Packing of documents into training sequences by lexical retrieval.

Documents become token ids and are sorted by the terms that tell them from the
rest of the corpus, so that related ones lie together. Runs of documents in this
order are shards of bounded size, however many documents there are. Each shard has an inverted index of its tokens with BM25 weights. A window opens with
an unused document; the index returns the unused documents that are most like it,
and they fill the window greedily. So a model that reads one sequence sees
related texts, and sequences have hardly any padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import byte_lengths, held, slices

WINDOW, END_OF_TEXT = 2048, 1
DOCUMENTS_PER_SHARD, TERMS = 2000, 12
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
#: How byte-level BPE splits text before it merges bytes; same tokens as the
#: public pattern, in a form that never backtracks.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class TextEncoder:
    """Token ids of texts by a byte-level BPE vocabulary of fewer than 65,536 ids.
    Texts that hold a special token's string take the slower way, which knows it."""

    def __init__(self, path: str):
        import json

        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        letters = _byte_letters()
        self.special = [x["content"] for x in model["added_tokens"]]
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in self.special}
        self.parts = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def whole(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def __call__(self, text: str) -> bytes:
        """The text's ids as unsigned 16-bit integers."""
        if any(x in text for x in self.special):
            ids = np.array(self.whole.encode(text, add_special_tokens=False).ids)
        else:
            ids = self.parts.encode_to_numpy(text, disallowed_special=())
        return ids.astype(np.uint16).tobytes()


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files of
    byte-level BPE: itself where it is printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _tokens(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = held(TextEncoder, path), np.uint16(END_OF_TEXT).tobytes()
        for batch in batches:
            for start, stop in slices(byte_lengths(batch.column(1)), 8_000_000):
                ids = [encoder(x or "") + end for x in batch.column(1)[start:stop].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return encode


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents have each term."""
    for batch in batches:
        found = [np.unique(np.frombuffer(x, np.uint16)) for x in batch.column(0).to_pylist()]
        terms, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint16)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int64)), pa.array(counts)], names=["term", "n"])


def _content_keys(documents: np.ndarray, total: int):
    """Adds a key to each document: its weightiest terms in the whole corpus, in one
    random order for all documents. The more of these terms two documents share, the
    likelier their keys begin alike."""
    idf = np.log1p((total - documents + 0.5) / (documents + 0.5)) * (documents > 1)
    place = np.random.default_rng(0).permutation(len(documents))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for ids in batch.column(1).to_pylist():
                terms, counts = np.unique(np.frombuffer(ids, np.uint16), return_counts=True)
                weight = idf[terms] * counts / (counts + 1.2)
                best = np.argsort(-weight, kind="stable")[:TERMS]
                keys.append(np.sort(place[terms[best[weight[best] > 0]]]).astype(">u2").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=["doc_id", "ids", "spread", "key"])

    return add


class _Index:
    """A BM25 index over the token ids of a shard's documents."""

    def __init__(self, texts: list[np.ndarray], k: float = 1.2, b: float = 0.75):
        found = [np.unique(x, return_counts=True) for x in texts]
        terms, counts = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        owner = np.repeat(np.arange(len(texts)), [len(x) for x, _ in found])
        lengths = np.array([len(x) for x in texts], float)
        documents = np.bincount(terms, minlength=2**16)
        self.idf = np.log1p((len(texts) - documents + 0.5) / (documents + 0.5)) * (documents > 1)
        norm = k * (1 - b + b * lengths / lengths.mean())[owner]
        weight = self.idf[terms] * counts * (k + 1) / (counts + norm)
        self.own = np.concatenate([[0], np.cumsum([len(x) for x, _ in found])])
        self.terms, self.weight = terms, weight
        order = np.argsort(terms, kind="stable")
        self.owner, self.impact = owner[order], weight[order]
        self.first = np.concatenate([[0], np.cumsum(documents)])
        self.size = len(texts)

    def alike(self, seed: int) -> np.ndarray:
        """The score of every document for the seed's weightiest terms."""
        own = slice(self.own[seed], self.own[seed + 1])
        terms = self.terms[own][np.argsort(-self.weight[own], kind="stable")[:TERMS]]
        scores = np.zeros(self.size)
        for term in terms:
            here = slice(self.first[term], self.first[term + 1])
            scores[self.owner[here]] += self.impact[here]
        return scores


def fill_windows(texts: list[np.ndarray], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Packs a shard: yields (document, start, length, sequence, offset).

    Whole windows of long documents are sequences of their own. What remains is
    packed: a seed, then its best unused neighbours that fit, then the beginning
    of the best one that does not. Only the last sequence can stay short.
    """
    sequence = 0
    start = np.array([len(x) // window * window for x in texts])
    left = np.array([len(x) for x in texts]) - start
    for document, whole in enumerate(start):
        for at in range(0, whole, window):
            yield document, at, window, sequence, 0
            sequence += 1
    index = _Index([x[s:] if len(x) > s else x for x, s in zip(texts, start)])
    waiting = np.argsort(-left, kind="stable")
    while (waiting := waiting[left[waiting] > 0]).size:
        seed = waiting[0]
        used = left[seed]
        yield seed, start[seed], used, sequence, 0
        start[seed] += used
        left[seed] = 0
        if used < window:
            near = waiting[1:][np.argsort(-index.alike(seed)[waiting[1:]], kind="stable")]
            for document in near:
                if left[document] <= window - used:
                    yield document, start[document], left[document], sequence, used
                    used += left[document]
                    start[document] += left[document]
                    left[document] = 0
                    if used == window:
                        break
            cut = near[left[near] > 0][:1]
            if used < window and cut.size:
                yield cut[0], start[cut[0]], window - used, sequence, used
                start[cut[0]] += window - used
                left[cut[0]] -= window - used
        sequence += 1


def _pack(shard: pa.Table, first: int) -> pa.RecordBatch:
    """The pieces of a shard, whose sequences are numbered from `first` on."""
    ids, texts = shard.column("doc_id").to_pylist(), shard.column("ids").to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i]))
    tokens = [np.frombuffer(texts[i], np.uint16) for i in order]
    rows = [(ids[order[d]], start, length, tokens[d][start : start + length].astype("<u4").tobytes(), len(tokens[d]),
             first + sequence, offset) for d, start, length, sequence, offset in fill_windows(tokens)]
    names = [x.split()[0] for x in PIECES.split(", ")]
    kinds = [pa.binary() if x == "ids" else pa.int64() for x in names]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)


def _pack_runs(size: int):
    """Packs every `size` consecutive documents of a partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, waiting, n = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size - n)
                waiting.append(part)
                n, batch = n + part.num_rows, batch.slice(part.num_rows)
                if n == size:
                    pieces = _pack(pa.Table.from_batches(waiting), sequence)
                    yield pieces
                    sequence, waiting, n = pieces.column(5)[-1].as_py() + 1, [], 0
        if n:
            yield _pack(pa.Table.from_batches(waiting), sequence)

    return pack


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents into sequences of at most 2,048 token ids.

    `documents` has `doc_id` and `text`; other columns are ignored. A document is
    its text's ids by the byte-level BPE file `tokenizer` (by default
    byte_bpe_50k.json in the folder named by TOKENIZER_DIR), then the id 1; a null
    or empty text is that id alone. Returns one row per piece: doc_id, start (ids
    of the document before it), length, ids (32-bit little-endian), doc_tokens,
    sequence_id and offset in the sequence. Every id is in exactly one piece. In each shard
    of at most 2,000 documents only the last sequence is short.

    Repeated rows, null ids and repeated ids are packed like any other document;
    an empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokens(tokenizer), "doc_id long, ids binary").checkpoint()
    total, holders = texts.count(), np.zeros(2**16)
    for term, n in texts.select("ids").mapInArrow(_holders, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    parts = min(total // DOCUMENTS_PER_SHARD + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Many documents can have the same key; the second column lets a range end among them.
    return texts.withColumn("spread", F.xxhash64(F.monotonically_increasing_id())).mapInArrow(
        _content_keys(holders, total), "doc_id long, ids binary, spread long, key binary").repartitionByRange(
        parts, "key", "spread").sortWithinPartitions("key", "spread").select("doc_id", "ids").mapInArrow(
        _pack_runs(DOCUMENTS_PER_SHARD), PIECES)
