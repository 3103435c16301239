"""Toxicity scores from subword embeddings averaged into a linear softmax.

Every character n-gram of a text has an embedding. The embeddings in a short
sliding window are averaged and a two-class softmax reads the average; the
text's score is that of its worst window, so one insult counts the same in ten
words as in ten thousand. Embeddings and softmax are trained together in
numpy. A misspelt or newly coined word still shares most of its n-grams with
the words seen in training.

Defined results: a NULL or empty text scores as a text without n-grams, which
is the model's bias (well below 0.5 for any usual training set). Repeated rows
score alike. Columns of the input other than the text are carried through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

ORDERS = (3, 4, 5)  # bytes per n-gram, a neighbouring word edge included
WINDOW = 16  # n-gram start positions averaged at a time
BUCKETS_LOG2 = 18
DIMENSIONS = 8
EDGE = 32

_FOLD = bytes(c if c > 127 or chr(c).isalnum() else EDGE for c in range(256))


@dataclass
class ToxicityModel:
    """One weight per n-gram bucket (its embedding times the softmax's direction), and a bias."""

    weights: np.ndarray
    bias: float


def text_bytes(text: str | None) -> bytes:
    """Lower-cased UTF-8 in which every sign that is no letter or digit is a word edge, padded by one window."""
    return b" " + (text or "").lower().encode("utf-8", "replace").translate(_FOLD) + b" " * WINDOW


def ngram_buckets(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order: the bucket of the n-gram at every position, and whether it lies in one word."""
    edges = np.cumsum(data == EDGE, dtype=np.int32)
    value = data.astype(np.uint32)
    rolling = value.copy()
    for n in range(2, max(ORDERS) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + value[n - 1:]
        if n in ORDERS:
            inside = edges[n - 2:len(data) - 1] == edges[:len(data) - n + 1]
            inside &= data[1:len(data) - n + 2] != EDGE
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield (mixed >> np.uint32(32 - BUCKETS_LOG2)).astype(np.int32), inside


def worst_windows(parts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text its largest window average, and where that window starts."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    at = np.zeros(len(data) + 1)
    for buckets, inside in ngram_buckets(data):
        at[1:len(buckets) + 1] += np.where(inside, weights[buckets], 0)
    np.cumsum(at, out=at)
    means = (at[WINDOW:] - at[:-WINDOW]) / WINDOW
    ends = np.cumsum([*map(len, parts)])
    starts = np.concatenate([[0], ends[:-1]])
    # A window may not reach beyond the padding into the next text.
    best = np.maximum.reduceat(means, np.stack([starts, ends - WINDOW], 1).ravel())[::2]
    hits = np.flatnonzero(means == np.repeat(best, np.diff(np.append(starts, len(means)))))
    where = hits[np.searchsorted(hits, starts)]
    return best, where


def train(texts: list[str | None], toxic: np.ndarray, steps: int = 250, batch: int = 256,
          rate: float = 0.5, decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax by AdaGrad on the worst window of each text.

    A quarter of each batch is toxic. With no toxic or no clean text
    there is nothing to tell apart: the model then scores all texts alike, by
    the only class seen.
    """
    toxic = np.asarray(toxic, bool)
    rng = np.random.default_rng(seed)
    size = 1 << BUCKETS_LOG2
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(size, np.float32), 4.0 if len(toxic) and toxic.all() else -4.0)
    data = [text_bytes(t) for t in texts]
    groups = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    vectors = rng.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 1, (2, DIMENSIONS)).astype(np.float32)
    bias, seen, seen_softmax, seen_bias = -1.0, np.full(size, 1e-3, np.float32), 1e-3, 1e-3
    for _ in range(steps):
        rows = np.concatenate([rng.choice(g, k) for g, k in zip(groups, (batch // 4, batch - batch // 4))])
        parts = [data[i] for i in rows]
        direction = softmax[1] - softmax[0]
        means, where = worst_windows(parts, vectors @ direction)
        error = 1 / (1 + np.exp(-(means + bias))) - toxic[rows]
        spans = np.frombuffer(b"".join(parts) + b" " * WINDOW, np.uint8)[where[:, None] + np.arange(WINDOW + max(ORDERS))]
        found, share = [], []
        for buckets, inside in ngram_buckets(spans.ravel()):
            row, offset = np.divmod(np.arange(len(buckets)), spans.shape[1])
            inside = inside & (offset < WINDOW)
            found.append(buckets[inside])
            share.append(error[row[inside]] / WINDOW)
        touched, place = np.unique(np.concatenate(found), return_inverse=True)
        slope = np.bincount(place, np.concatenate(share)).astype(np.float32)
        to_softmax = slope @ vectors[touched]
        seen[touched] += slope ** 2
        vectors[touched] -= rate * (slope / np.sqrt(seen[touched]))[:, None] * direction + decay * vectors[touched]
        seen_softmax += float(to_softmax @ to_softmax)
        softmax += 0.1 * np.outer([1, -1], to_softmax) / np.sqrt(seen_softmax)
        seen_bias += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(seen_bias)
    return ToxicityModel((vectors @ (softmax[1] - softmax[0])).astype(np.float32), float(bias))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000,
        max_chars: int = 4_000) -> ToxicityModel:
    """Train on labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_rows`` labels take part, picked by a hash of the id, and of
    their documents those of at most ``max_chars`` characters, so what the
    driver receives is bounded. Labels without a document or a value are
    ignored; an id labelled twice is toxic if any of its labels says so, and of
    several texts under one id the first in order takes part. It is an error if all
    labelled documents are longer, as nothing could be learned from them.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (documents.select("doc_id", "text").where(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toPandas()
            .sort_values("doc_id", ignore_index=True))
    if rows.empty and documents.join(F.broadcast(chosen), "doc_id", "left_semi").head(1):
        raise ValueError(f"all labelled documents have more than {max_chars} characters; raise max_chars")
    return train(list(rows["text"]), rows["toxic"].to_numpy() > 0)


def score_texts(texts: pd.Series, model: ToxicityModel, at_a_time: int = 1 << 21) -> pd.Series:
    """Probability of being toxic for each text, taking about ``at_a_time`` bytes together."""
    out, parts, held = [], [], 0

    def flush():
        out.append(worst_windows(parts, model.weights)[0])

    for text in texts:
        parts.append(text_bytes(text))
        held += len(parts[-1])
        if held >= at_a_time:
            flush()
            parts, held = [], 0
    if parts:
        flush()
    logits = np.concatenate(out) if out else np.empty(0)
    return pd.Series(1 / (1 + np.exp(-(logits + model.bias))))


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """All rows of ``documents`` with one more column, the probability that the text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return score_texts(texts, model)

    return documents.withColumn(column, score("text"))
