"""Exact deduplication against a catalogue of known texts, through minimal perfect hashing.

The catalogue has one row per distinct SHA-256 digest with the document that
stays. It is cut into shards; each shard becomes a minimal perfect hash whose
slots hold the full digests and the winners' ids. A document's digest leads to
one slot and counts as known only if all 32 bytes agree. Texts that the
catalogue lacks are grouped among themselves in the same way.

Defined results: NULL counts as the empty text; texts are equal when identical
byte for byte. Of equal texts the row with the largest id stays, a NULL id
being the smallest; of rows equal in id as well, one stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shelfscope.llm.rows import retain, text_key
from shelfscope.session import shared_dir

SHARD_ROWS = 32_768

# Ids travel as text: pandas would turn a column of integers with a NULL into floats.
RESOLVED = ("doc_id string, text_key long, row_id long, digest binary, keep_id string, group_size long, "
            "kept boolean, known boolean")


class PerfectHash:
    """A minimal perfect hash of distinct 32-byte keys: n keys take the slots 0 to n - 1.

    Each level spreads the remaining keys over twice as many places; keys
    alone in their place are done, the others go to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        rest, used = keys, 0
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest) + 1)
            alone = np.bincount(place, minlength=2 * len(rest) + 1) == 1
            self.levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1).astype(np.int32))
            used += int(alone.sum())
            rest = rest[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1) + keys[:, 2] * np.uint64(level)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(11)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; a key that was not built in gets any slot, or -1."""
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self.levels):
            slot = table[self._place(keys[rest], level, len(table))]
            out[rest[slot >= 0]] = slot[slot >= 0]
            rest = rest[slot < 0]
        return out


def digest_words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def look_up(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Resolve one shard's documents against its part of the catalogue."""
    rows, known = rows.reset_index(drop=True), known.drop_duplicates("digest")
    keys, wanted = digest_words(known["digest"]), digest_words(rows["digest"])
    index = PerfectHash(keys)
    slots = np.empty(len(keys), np.int64)
    slots[index.slots(keys)] = np.arange(len(keys))
    at = index.slots(wanted)
    member = at >= 0
    at = slots[at[member]]
    same = (keys[at] == wanted[member]).all(axis=1)
    member[member] = same
    found = known.iloc[at[same]].reset_index(drop=True)
    found.index = np.flatnonzero(member)
    out = rows[["doc_id", "text_key", "row_id", "digest"]].copy()
    out["keep_id"] = found["keep_id"].astype(object)
    out["group_size"] = found["group_size"].astype("Int64")
    out["kept"] = False
    out.loc[found.index, "kept"] = (found["keep_row"] == rows["row_id"][found.index]).to_numpy()
    out["known"] = member
    return out


def catalogue(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: the id and row that stay, and how many rows share the text."""
    return (rows.groupBy("digest")
            .agg(F.max(F.struct("doc_id", "row_id")).alias("winner"), F.count("*").alias("group_size"))
            .select("digest", F.col("winner.doc_id").alias("keep_id"), F.col("winner.row_id").alias("keep_row"),
                    "group_size"))


def resolve(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Each row's entry in the catalogue ``known``; shards with many rows are split over several tasks."""
    shards = max(1, -(-known.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    rows = rows.withColumn("shard", shard).withColumn("doc_id", F.col("doc_id").cast("string"))
    # One short row per 32,768 distinct texts: some 10 MB for 30 billion documents.
    splits = F.broadcast(rows.groupBy("shard").agg(F.ceil(F.count("*") / F.lit(2 * SHARD_ROWS)).alias("parts")))
    dealt = rows.join(splits, "shard").withColumn("part", F.pmod(F.xxhash64("row_id"), "parts"))
    copies = (known.withColumn("shard", shard).withColumn("keep_id", F.col("keep_id").cast("string")).join(splits, "shard")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    # New columns under the same names, as both sides stem from the same rows.
    copies = copies.select(*(F.col(c).alias(c) for c in ("shard", "part", "digest", "keep_id", "keep_row", "group_size")))
    return (dealt.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
            .applyInPandas(look_up, RESOLVED)
            .withColumns({name: F.col(name).cast("long") for name in ("doc_id", "keep_id")}))


def digests(documents: DataFrame) -> DataFrame:
    """Id, text key and digest of every row, written once so that row numbers stay as they are."""
    shared_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                            F.unhex(F.sha2(text, 256)).alias("digest"),
                            F.monotonically_increasing_id().alias("row_id")).checkpoint()


def find_repeats(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: which id stays for its text, how many rows share it, whether this row stays.

    ``history`` is a catalogue of earlier documents (see ``catalogue``): a text
    that it knows stays there, and all its new copies go. Without one, the
    catalogue is made from ``documents``.
    """
    rows = digests(documents)
    if history is None:
        return resolve(rows, catalogue(rows))
    seen = resolve(rows, history).withColumn("kept", F.lit(False)).checkpoint()
    new = seen.where("not known").select("doc_id", "text_key", "row_id", "digest")
    return seen.where("known").unionByName(resolve(new, catalogue(new)))


def drop_repeats(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """``documents`` without repeated texts, columns unchanged."""
    verdicts = find_repeats(documents, history)
    same = verdicts.groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"), F.max("kept").alias("kept"))
    return retain(documents, same.where("kept"))
