"""Hard negatives: rows of another label that score close to an anchor's own positives.

Vectors are scaled to whole numbers, and scores are their exact inner products.
The products come from float32 matrix multiplication in a residue number
system: each matrix is taken modulo several small primes, so that no sum
leaves the range in which float32 is exact, and the signed score is put
together again from its residues.

Anchors are compared with all rows, in blocks: a block of anchors of bounded
size is broadcast, and every partition keeps only its best rows for each
anchor. A first pass finds the positives, a second one the negatives in each
positive's window.

Defined results: rows without id, label or vector, or with a NULL, NaN or
infinite component, take no part. A shorter vector counts as filled up with
zeros. Rows with the anchor's id are neither its positives nor its negatives;
other repeated rows each count. Repeated anchor rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfscope.session import shared_dir

SCALE = 256  # a component x counts as floor(SCALE * x)
POSITIVES, NEGATIVES = 5, 10
NEAREST, FARTHEST = 90, 30  # a negative's score in percent of the positive's
BLOCK_BYTES = 64 << 20  # of the anchors that are broadcast at once
EXACT = 1 << 24  # float32 holds every whole number up to this
COLUMNS_AT_ONCE = 4096
TILE = 1024, 4096  # anchors and rows in one product


class ResidueProduct:
    """Exact inner products of whole-number vectors whose components are at most ``largest`` in size."""

    def __init__(self, dimensions: int, largest: int):
        self.width = max(1, min(dimensions, COLUMNS_AT_ONCE))
        bound = max(1, dimensions * largest ** 2)
        if bound > 1 << 56:
            raise ValueError(f"scores up to {bound} don't fit; scale the vectors down")
        # Centred residues are at most p / 2, so a sum over ``width`` products stays exact.
        candidate = min(4095, 2 * int((EXACT / self.width) ** 0.5) + 1)
        self.primes: list[int] = []
        while 0.4 * np.prod(self.primes, dtype=float) <= bound:
            if candidate > 2 and all(candidate % k for k in range(2, int(candidate ** 0.5) + 1)):
                self.primes.append(candidate)
            candidate -= 1

    @staticmethod
    def _centred(values: np.ndarray, prime: int) -> np.ndarray:
        values -= np.rint(values * np.float32(1 / prime)) * np.float32(prime)
        return values

    def residues(self, matrix: np.ndarray) -> list[np.ndarray]:
        """The int64 ``matrix`` modulo each prime, as float32 from -p/2 to p/2."""
        rest = [np.mod(matrix, p) for p in self.primes]
        return [(r - p * (r > p // 2)).astype(np.float32) for r, p in zip(rest, self.primes)]

    def scores(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Inner products of the rows of both matrices, given by their residues."""
        digits: list[np.ndarray] = []
        total, weight = 0, 1
        for a, b, prime in zip(left, right, self.primes):
            digit = np.zeros((len(a), len(b)), np.float32)
            for start in range(0, a.shape[1], self.width):
                part = slice(start, start + self.width)
                digit = self._centred(digit + self._centred(a[:, part] @ b[:, part].T, prime), prime)
            # Chinese remaindering: each prime adds one digit of a mixed-radix number.
            for earlier, value in zip(self.primes, digits):
                inverse = pow(earlier, -1, prime)
                inverse -= prime * (inverse > prime // 2)
                digit = self._centred((digit - value) * np.float32(inverse), prime)
            digits.append(digit)
            total = total + digit.astype(np.int64) * weight
            weight *= prime
        return total


def best(found: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The first ``keep`` rows of each window: highest score first, ties by smaller id."""
    order = np.lexsort((found["id"], -found["score"], found["window"]))
    found = found.iloc[order]
    return found[found.groupby("window").cumcount() < keep]


class Search:
    """The best rows of a partition for windows of scores around anchors.

    ``low`` and ``high`` have a row for each anchor and a column for each of its
    windows; ``same_label`` says which rows a window takes.
    """

    def __init__(self, anchors: pd.DataFrame, product: ResidueProduct, low: np.ndarray, high: np.ndarray,
                 same_label: bool, keep: int, dimensions: int):
        self.ids, self.product, self.low, self.high = anchors["vec_id"].to_numpy(), product, low, high
        self.same_label, self.keep, self.dimensions = same_label, keep, dimensions
        self.labels, self.codes = np.unique(anchors["label"].to_numpy(), return_inverse=True)
        self.residues = product.residues(whole(anchors["embedding"], dimensions))

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"window": [], "score": [], "id": []}, dtype=np.int64)
        low, rows_at_once = self.low.copy(), TILE[1]
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                rows = batch.iloc[start:start + rows_at_once]
                found = [kept, *self.hits(rows, low)]
                if len(found) > 1:
                    kept = best(pd.concat(found), self.keep)
                    full = kept[kept.groupby("window").cumcount() == self.keep - 1]
                    low.reshape(-1)[full["window"]] = full["score"]  # only better rows, or ties, can still enter
        yield kept

    def hits(self, rows: pd.DataFrame, low: np.ndarray) -> Iterator[pd.DataFrame]:
        """Rows that fall into a window, for one tile of anchors after the other."""
        ids, residues = rows["vec_id"].to_numpy(), self.product.residues(whole(rows["embedding"], self.dimensions))
        codes = pd.Index(self.labels).get_indexer(rows["label"])
        for first in range(0, len(self.ids), TILE[0]):
            tile = slice(first, first + TILE[0])
            scores = self.product.scores([r[tile] for r in self.residues], residues)
            allowed = ((self.codes[tile, None] == codes) == self.same_label) & (self.ids[tile, None] != ids)
            for window in range(low.shape[1]):
                anchor, row = np.nonzero(allowed & (scores >= low[tile, window, None]) & (scores <= self.high[tile, window, None]))
                yield pd.DataFrame({"window": (first + anchor) * low.shape[1] + window, "score": scores[anchor, row], "id": ids[row]})


def whole(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), dimensions), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = np.floor(np.asarray(vector, np.float64) * SCALE)
    return out


def search(rows: DataFrame, find: Search) -> DataFrame:
    """``window``, ``score``, ``id`` and ``rank`` of the best rows of all partitions."""
    order = Window.partitionBy("window").orderBy(F.col("score").desc(), "id")
    held = rows.sparkSession.sparkContext.broadcast(find)
    return (rows.mapInPandas(lambda batches: held.value(batches), "window long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= find.keep))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Hard negatives for each anchor and each of its best ``positives`` other rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Negatives score from
    ``FARTHEST`` to ``NEAREST`` percent of the positive; the best of them are
    returned with their ``rank``.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select("vec_id", "label", "embedding")
    sizes = rows.agg(F.max(F.size("embedding")).alias("dimensions"),
                     F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))).alias("largest")).first()
    anchors = rows.where(is_anchor).distinct()
    count, dimensions = anchors.count(), sizes["dimensions"] or 0
    product = ResidueProduct(dimensions, int((sizes["largest"] or 0) * SCALE) + 1)
    blocks = -(-count * max(1, dimensions) * 4 * len(product.primes) // block_bytes)
    parts = []
    for block in range(blocks):
        # The whole row decides the block, so that no id can fill one alone.
        own = anchors.where(F.pmod(F.xxhash64("vec_id", "label", "embedding"), F.lit(blocks)) == block).toPandas()
        if len(own):
            parts.append(_mine_block(rows, own, product, dimensions, positives, negatives).checkpoint())
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, parts)


def _mine_block(rows: DataFrame, anchors: pd.DataFrame, product: ResidueProduct, dimensions: int,
                positives: int, negatives: int) -> DataFrame:
    every = np.full((len(anchors), 1), np.iinfo(np.int64).max)
    near = search(rows, Search(anchors, product, -every, every, True, positives, dimensions)).toPandas()
    # Windows of scores around each positive; those of absent ones stay empty.
    low, high = np.ones((2, len(anchors), positives), np.int64) * [[[1]], [[0]]]
    at = near["window"], near["rank"] - 1
    low[at], high[at] = -(-near["score"] * FARTHEST // 100), near["score"] * NEAREST // 100
    near = near.assign(anchor_id=anchors["vec_id"].to_numpy()[near["window"]], window=near["window"] * positives + near["rank"] - 1)
    known = rows.sparkSession.createDataFrame(near[["window", "anchor_id", "id", "score"]],
                                              "window long, anchor_id long, positive_id long, positive_score long")
    return (search(rows, Search(anchors, product, low, high, False, negatives, dimensions)).join(known, "window")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
