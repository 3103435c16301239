"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, text_key string, row string, copies string, label string"

BASE = ("the quick brown fox jumps over the lazy dog while seven grey cats watch from the old stone wall "
        "and nobody in the village seems to mind the noise they make every single evening of the year")

TEXTS = [
    (1, BASE), (2, BASE), (2, BASE), (3, BASE.replace("seven", "eight")), (4, BASE.upper()),
    (5, None), (6, ""), (7, " \n\t "), (None, "a text without an id"), (None, "a text without an id"), (8, "One"),
    (9, "été À côté — ΑΒΓ, naïve words: " + BASE[:60]), (9, "the same id with another text"),
    (10, "long " * 30_000), (11, "x" * 50_000), (2**60 + 1, BASE + " extra"), (2**60 + 3, "only once"),
]


def documents(spark, rows=None):
    """Rows with columns whose names the operators use themselves, here without meaning."""
    rows = TEXTS if rows is None else rows
    return spark.createDataFrame([(i, t, "en", "k", "r", None, "l") for i, t in rows], SCHEMA)


def sort_key(value):
    return tuple((v is not None, v) for v in value)
