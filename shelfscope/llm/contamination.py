"""Benchmark passages inside training documents, found by winnowing.

Every run of ten consecutive words of a benchmark item (all words of a shorter
item) is a window. Of the hashes of the five-word grams in a window only the
smallest is kept, as its fingerprint. A document goes through the same steps,
so a passage of ten shared words always yields a shared fingerprint. Each
match is then extended to the whole window and compared word by word.

Defined results: NULL and texts without words have no words and no hits, and
an item without words has no windows. Items with a NULL id are found but can't
be listed. Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shelfscope.llm.rows import text_key

WINDOW_WORDS = 10
GRAM_WORDS = 5
PIECE_WINDOWS = 100  # windows of a text searched together
BLOCK_WINDOWS = 200_000  # windows broadcast at a time: some 30 MB

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, ASCII digits and all signs beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def winnow(rows: DataFrame, length: int) -> DataFrame:
    """Adds ``least``: for each run of ``length`` words, the smallest hash of the grams in it."""
    gram = min(GRAM_WORDS, length)
    kept = length - gram + 1
    hashes = rows.where(F.size("words") >= length).withColumn(
        "grams", F.expr(f"transform(sequence(1, size(words) - {gram - 1}), i -> xxhash64(slice(words, i, {gram})))"))
    return hashes.withColumn(
        "least", F.expr(f"transform(sequence(1, size(grams) - {kept - 1}), i -> array_min(slice(grams, i, {kept})))")
    ).drop("grams")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: words, how many, fingerprint, and the ids of the items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words")).where("size(words) > 0")

    def of(length: int, rows: DataFrame) -> DataFrame:
        return winnow(rows, length).select("item", F.posexplode("least").alias("at", "fingerprint"), "words").select(
            "item", "fingerprint", F.lit(length).alias("length"),
            F.array_join(F.slice("words", F.col("at") + 1, F.lit(length)), " ").alias("window"))

    parts = [of(window_words, items)] + [of(n, items.where(F.size("words") == n)) for n in range(1, window_words)]
    return (reduce(DataFrame.unionByName, parts).groupBy("length", "fingerprint", "window")
            .agg(F.collect_set("item").alias("items")))


def find_windows(documents: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Where the ``windows`` of ``length`` words occur: one row per document, place and window.

    Texts are searched in short overlapping pieces, so the work grows with
    their length and not with its square.
    """
    texts = documents.select("doc_id", text_key().alias("text_key"), words(F.col("text")).alias("words"))
    cut = F.expr(f"""transform(sequence(0, greatest(0, size(words) - {length}), {PIECE_WINDOWS}),
                 i -> struct(i as skipped, slice(words, i + 1, {PIECE_WINDOWS + length - 1}) as words))""")
    rows = winnow(texts.select("doc_id", "text_key", F.explode(cut).alias("piece"))
                  .select("doc_id", "text_key", "piece.skipped", "piece.words"), length)
    shared = (rows.select("*", F.explode(F.array_distinct("least")).alias("fingerprint"))
              .join(F.broadcast(windows.select("fingerprint").distinct()), "fingerprint", "left_semi"))
    places = shared.select("doc_id", "text_key", "skipped", "words", F.explode(
        F.expr("filter(sequence(1, size(least)), i -> least[i - 1] = fingerprint)")).alias("first"))
    return (places.withColumn("window", F.array_join(F.slice("words", F.col("first"), F.lit(length)), " "))
            .join(F.broadcast(windows.select("window", "items")), "window")
            .withColumn("first", F.col("first") + F.col("skipped"))
            .select("doc_id", "text_key", F.struct("first", (F.col("first") + length).alias("end")).alias("span"), "items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``n_words``, how many of them are in benchmark windows, and which ``items`` those are from.

    The benchmark is compared in blocks of bounded size, so that each can be
    broadcast; one block is enough up to a million benchmark words or so.
    """
    windows = benchmark_windows(benchmark, window_words).checkpoint()
    found = []
    for length, count in sorted(windows.groupBy("length").count().collect()):
        blocks = -(-count // BLOCK_WINDOWS)
        for block in range(blocks):
            own = windows.where((F.col("length") == length) & (F.pmod("fingerprint", F.lit(blocks)) == block))
            found.append(find_windows(documents, own, length))
    base = documents.select("doc_id", text_key().alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    if not found:
        return base.select("doc_id", "text_key", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    # The words under overlapping spans, each counted once: spans are taken in order.
    covered = F.aggregate(
        F.array_sort(F.collect_set("span")), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, span: F.struct(F.greatest(acc["end"], span["end"]).alias("end"),
                                   (acc["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(acc["end"], span["first"]))).alias("total")),
        lambda acc: acc["total"].cast("long"))
    hits = (reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key")
            .agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "items"))
    return (base.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark window, columns unchanged."""
    bad = (find_contamination(documents, benchmark).where("n_hit > 0")
           .select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct())
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    return rows.join(bad, F.col("id").eqNullSafe(F.col("bad_id")) & (F.col("key") == F.col("bad_key")), "left_anti").select("row.*")
