"""Removal of lines that many documents share.

The distinct hashes of frequent lines are dealt into shards. In each shard a
minimal perfect hash gives every line hash a slot of its own in compact arrays:
its fingerprint, the number of documents that hold it and the document that keeps
it. Documents look their line hashes up in these arrays; no lines are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import mix

SPACES = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD, LOOKUPS_PER_TASK = 200_000, 1_000_000


class PerfectHash:
    """A minimal perfect hash of distinct 128-bit keys, given as two columns.

    Each level has a bit array of twice the remaining keys. Keys that are alone
    on their bit stay there, the others go on to the next level; a key's slot is
    the number of set bits before its own. Other keys get any slot or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, first = [], 0
        while len(keys):
            size = 2 * len(keys) + 1
            bit = self._bit(keys, len(self.levels), size)
            alone = np.bincount(bit, minlength=size) == 1
            self.levels.append((alone, first + np.cumsum(alone) - alone))
            first += int(alone.sum())
            keys = keys[~alone[bit]]

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        keys = keys.astype(np.uint64)
        return (mix(mix(keys[:, 0] + np.uint64(level)) + keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, before) in enumerate(self.levels):
            bit = self._bit(keys[left], level, len(alone))
            here = alone[bit]
            found[left[here]] = before[bit[here]]
            left = left[~here]
        return found


def line_keys(text: bytes, least: int) -> list[tuple[bytes, bytes]]:
    """Each line of a UTF-8 text with the 128-bit hash of its key: the line without
    blanks around it, A to Z in lower case. The hash is empty for keys of fewer
    than `least` characters."""
    found = []
    for line in text.split(b"\n"):
        key = line.strip(SPACES).lower()
        long = len(key) >= least and (key.isascii() or len(key.decode("utf-8", "replace")) >= least)
        found.append((line, xxhash.xxh3_128_digest(key) if long else b""))
    return found


def _long_lines(least: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                own = {key for _, key in line_keys(text or b"", least) if key}
                keys.extend(own)
                ids.extend([doc_id] * len(own))
            pairs = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["id", "key", "print"])

    return read


def _look_up(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The lines of documents that the shard's arrays give to another document."""
    if not len(shard) or not len(lines):
        return pd.DataFrame({"id": [], "key": []}).astype("int64")
    keys = shard[["key", "print"]].to_numpy()
    order = PerfectHash(keys)
    slot = order.slots(keys)
    prints, counts, keepers = (np.empty(len(keys), np.int64) for _ in range(3))
    prints[slot], counts[slot], keepers[slot] = (shard[x].to_numpy() for x in ("print", "n", "keeper"))
    at = order.slots(lines[["key", "print"]].to_numpy())
    drop = (at >= 0) & (prints[at] == lines["print"].to_numpy()) & (counts[at] > 0) & (keepers[at] != lines["id"].to_numpy())
    return lines.loc[drop, ["id", "key"]]


def _without(least: int):
    @F.pandas_udf("text string, dropped long")
    def clean(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, drops in parts:
            rows = []
            for text, drop in zip(texts, drops):
                if text is None or drop is None:
                    rows.append((None, 0))
                    continue
                gone = {int(x).to_bytes(8, "little", signed=True) for x in drop}
                lines = line_keys(text.encode("utf-8", "surrogatepass"), least)
                kept = [line for line, key in lines if not key or key[:8] not in gone]
                rows.append((b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines) - len(kept)))
            yield pd.DataFrame(rows, columns=["text", "dropped"])

    return clean


def drop_shared_lines(documents: DataFrame, least_characters: int = 40, least_documents: int = 5) -> DataFrame:
    """The documents without the lines that many of them share.

    A line's key is the line without blanks and tabs around it, A to Z in lower
    case. Keys of at least `least_characters` characters that occur in at least
    `least_documents` documents lose all their lines but those in the document
    with the largest doc_id. Returns the columns of `documents`, with `text`
    replaced, and two more: n_lines (before) and n_dropped. They replace columns
    of the same names.

    A null or empty text is one empty line and comes back empty. Rows that repeat
    a doc_id count as one document and are cleaned alike; rows without a doc_id
    count as one document below all others.
    """
    lowest = F.lit(-(2**63))
    ids = F.coalesce(F.col("doc_id").cast("long"), lowest)
    lines = documents.select(ids.alias("id"), "text").mapInArrow(
        _long_lines(least_characters), "id long, key long, print long").checkpoint()
    frequent = lines.distinct().groupBy("key", "print").agg(
        F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= least_documents).checkpoint()

    shards = frequent.count() // KEYS_PER_SHARD + 1
    copies = lines.count() // (LOOKUPS_PER_TASK * shards) + 1
    shard = F.pmod(F.shiftright("key", 7), F.lit(shards)).alias("shard")
    arrays = frequent.select(shard, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
                             "key", "print", "n", "keeper")
    wanted = lines.select(shard, F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int").alias("copy"), "id", "key", "print")
    drops = wanted.groupBy("shard", "copy").cogroup(arrays.groupBy("shard", "copy")).applyInPandas(
        _look_up, "id long, key long")

    # Names that the documents' own columns don't have.
    taken = {x.lower() for x in documents.columns}
    own, other, drop, clean = (next(f"{'_' * i}{x}" for i in range(1, len(taken) + 2) if f"{'_' * i}{x}" not in taken)
                               for x in ("own", "other", "drop", "clean"))
    drops = drops.groupBy(F.col("id").alias(other)).agg(F.collect_list("key").alias(drop))
    text = F.coalesce("text", F.lit(""))
    joined = documents.withColumn(own, ids).join(drops, F.col(own) == F.col(other), "left").withColumn(
        clean, _without(least_characters)(F.when(F.col(drop).isNotNull(), text), drop))
    return joined.withColumns({
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.col(clean)["dropped"], F.lit(0)).cast("long"),
        "text": F.coalesce(F.col(clean)["text"], text),
    }).drop(own, other, drop, clean)
