"""Near-duplicate groups by SimHash, searched with a Gray-order hierarchical index.

Fingerprints that differ in at most ``DISTANCE`` bits are linked, and linked
documents form groups. The index has two parts:

* Its top level spreads over the cluster. The 64 bits form five blocks. Three
  differing bits leave at least two blocks equal, so every link is found among
  fingerprints that share one of the ten patterns of two blocks.
* Below each pattern the fingerprints are sorted by Gray rank, which puts those
  with few differing bits side by side. Each run of eight gets a node with the
  bits that all eight share, each run of eight nodes another, and so on. A
  search adds up the differing bits on the way down and leaves a whole group as
  soon as the sum is too large, or once the group is already linked.

Defined results: a text without words has fingerprint zero and is linked like
any other. A NULL id never names a group if another id is in it. Repeated rows
belong to the same group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from shelfscope.llm.rows import retain, text_key
from shelfscope.session import shared_dir

SHINGLE_WORDS = 3
DISTANCE = 3
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit, number of bits
FAN_OUT = 8
SEED = 42


def shingle_hashes(text: str | None, words_each: int = SHINGLE_WORDS) -> list[int]:
    """Hashes of all word shingles; a shorter text is one shingle, one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, ends = [0, *ends[:-1]], ends[min(words_each, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends)]


def fingerprints(texts: pd.Series, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is set if it is set in more than half of the shingles' hashes."""
    each = [np.array(shingle_hashes(t, words_each), np.uint64) for t in texts]
    lengths = np.array([*map(len, each)], np.int64)
    full = np.flatnonzero(lengths)
    out = np.zeros(len(each), np.uint64)
    if not len(full):
        return out
    hashes, lengths = np.concatenate(each), lengths[full]
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    # Four bits are counted at a time in 16-bit lanes, so a sum may cover 65,535 hashes.
    runs = [np.arange(s, s + n, 65_535) for s, n in zip(starts, lengths)]
    first = np.concatenate([[0], np.cumsum([*map(len, runs)])[:-1]])
    cuts, lane = np.concatenate(runs), np.uint64(0x0001000100010001)
    for bit in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lane, cuts)
        counts = np.add.reduceat(sums.view("<u2").reshape(-1, 4).astype(np.int64), first)
        for k in range(4):
            out[full] |= (2 * counts[:, k] > lengths).astype(np.uint64) << np.uint64(bit + 16 * k)
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code word in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; a group is named by its smallest member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (group != group[group]).any():
            group = group[group]


def link(codes: np.ndarray, distance: int = DISTANCE, at_a_time: int = 1 << 20) -> np.ndarray:
    """Groups of distinct fingerprints, by the hierarchical index: each one's group number."""
    order = np.argsort(gray_rank(codes))
    codes = codes[order]
    both = either = codes
    levels = []  # from the leaves up: shared bits' values, and which bits are shared
    while True:
        levels.append((both, ~(both ^ either)))
        if len(both) <= FAN_OUT:
            break
        pad = np.arange(-(-len(both) // FAN_OUT) * FAN_OUT).clip(max=len(both) - 1)
        both = np.bitwise_and.reduce(both[pad].reshape(-1, FAN_OUT), 1)
        either = np.bitwise_or.reduce(either[pad].reshape(-1, FAN_OUT), 1)
    group, done = np.arange(len(codes)), 0
    while done < len(codes):
        ask = np.arange(done, min(len(codes), done + max(1, at_a_time // len(codes))))
        done = ask[-1] + 1
        query, node = (x.ravel() for x in np.meshgrid(ask, np.arange(len(levels[-1][0])), indexing="ij"))
        differing = np.zeros(len(query), np.uint8)
        span = FAN_OUT ** (len(levels) - 1)
        for depth in reversed(range(len(levels))):
            value, shared = levels[depth]
            new = shared[node]
            if depth + 1 < len(levels):
                new = new & ~levels[depth + 1][1][node // FAN_OUT]
            differing = differing + np.bitwise_count((codes[query] ^ value[node]) & new)
            # Members of a node that are all in the query's group need no further look.
            edges = np.arange(0, len(codes), span)
            low, high = np.minimum.reduceat(group, edges), np.maximum.reduceat(group, edges)
            linked = (low[node] == group[query]) & (high[node] == group[query])
            go = (differing <= distance) & ~linked
            query, node, differing = query[go], node[go], differing[go]
            if depth:
                query, differing = query.repeat(FAN_OUT), differing.repeat(FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                real = node < len(levels[depth - 1][0])
                query, node, differing, span = query[real], node[real], differing[real], span // FAN_OUT
        group = merge(group, query, node)
    out = np.empty(len(codes), np.int64)
    out[order] = group
    return out


def links_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among fingerprints that share a pattern; rows arrive sorted by pattern."""
    held = pd.DataFrame({"mask": [], "pattern": [], "code": []}, dtype=np.int64)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        codes, found = rows["code"].to_numpy().view(np.uint64), []
        new = (rows[["mask", "pattern"]].diff() != 0).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(rows)))
        # Patterns with a single node at most: compare all of them at once.
        small = np.repeat(np.where(sizes <= FAN_OUT, np.arange(len(sizes)), -1 - np.arange(len(sizes))), sizes)
        for step in range(1, min(FAN_OUT, len(codes))):
            near = (small[step:] == small[:-step]) & (small[step:] >= 0)
            near &= np.bitwise_count(codes[step:] ^ codes[:-step]) <= DISTANCE
            found.append((codes[:-step][near], codes[step:][near]))
        for start, size in zip(starts[sizes > FAN_OUT], sizes[sizes > FAN_OUT]):
            part = codes[start:start + size]
            group = link(part)
            _, first, place = np.unique(group, return_index=True, return_inverse=True)
            hub = part[first[place]]
            found.append((hub[hub != part], part[hub != part]))
        a, b = (np.concatenate([x[k] for x in found]) if found else np.empty(0, np.uint64) for k in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True)
        last = held[["mask", "pattern"]].iloc[-1] if len(held) else 0
        open_from = int((held[["mask", "pattern"]] != last).any(axis=1).sum())  # the last pattern may go on
        if open_from >= 65_536:
            yield links(held.iloc[:open_from])
            held = held.iloc[open_from:].reset_index(drop=True)
    if len(held):
        yield links(held)


def fingerprint_links(codes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``DISTANCE`` bits; ``codes`` is distinct."""
    masks = [sum(((1 << n) - 1) << at for at, n in pair) for pair in combinations(BLOCKS, len(BLOCKS) - DISTANCE)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    patterns = F.explode(F.array(*(F.struct(F.lit(i).cast("long").alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("pattern"))
                                   for i, m in enumerate(signed))))
    return (codes.select("code", patterns.alias("p")).select("p.mask", "p.pattern", "code")
            .repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
            .mapInPandas(links_in_order, "a long, b long").distinct())


def connect(links: DataFrame) -> DataFrame:
    """Connected groups: every linked ``node`` with its group's smallest member as ``hub``.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest node around it.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub")).where("node <> hub").distinct().checkpoint()
    state = None
    while True:
        around = edges.unionByName(edges.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
        least = around.groupBy("node").agg(F.least("node", F.min("hub")).alias("least"))
        large = (around.join(least, "node").where("hub > node")
                 .select(F.col("hub").alias("node"), F.col("least").alias("hub")).distinct())
        least = large.groupBy("node").agg(F.min("hub").alias("least"))
        small = (large.join(least, "node").select(F.explode(F.array("node", "hub")).alias("node"), F.col("least").alias("hub"))
                 .where("node <> hub").distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: fingerprint ``code`` and ``component_id``, the smallest id of its group."""
    shared_dir(documents.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts).view(np.int64))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                            fingerprint("text").alias("code")).checkpoint()
    codes = rows.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    hubs = connect(fingerprint_links(codes.select("code")))
    named = codes.join(hubs, codes["code"] == hubs["node"], "left").select("code", "first_id", F.coalesce("hub", "code").alias("hub"))
    smallest = named.groupBy("hub").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(smallest, "hub").select("code", "component_id"), "code")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group, the one with the smallest id, columns unchanged."""
    rows = near_duplicates(documents)
    best = rows.groupBy("component_id", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    # An id may name several texts of a group; the smallest text key then decides.
    chosen = best.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component_id").agg(
        F.min(F.struct("doc_id", "text_key", "copies")).alias("w")).select("w.*")
    return retain(documents, chosen)
