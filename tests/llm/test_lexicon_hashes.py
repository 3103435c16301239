import random

from pyspark.sql import functions as F

from shelfscope.llm import lexicon_hashes as lh
from tests.llm.tables import SCHEMA, TEXTS, documents


def made_up_texts(count=300, words=400):
    """Random texts of made-up words, some of them long."""
    rng = random.Random(5)
    return [(i, " ".join(f"w{int(rng.paretovariate(0.4)) % 3000}x" for _ in range(words * (1 + 9 * (i % 10 == 0))))) for i in range(count)]


def test_lexicon_holds_the_band(spark):
    rows = made_up_texts()
    sets = [set(text.split()) for _, text in rows]
    counts = {word: sum(word in own for own in sets) for word in set().union(*sets)}
    want = {word for word, n in counts.items() if 0.05 <= n / len(rows) <= 0.3}
    value = lh.lexicon(documents(spark, rows), 0.05, 0.3)
    found = set(spark.range(1).select(value).first()[0])
    hashed = spark.createDataFrame([(w,) for w in want], "w string").select(F.xxhash64("w")).collect()
    assert found == {r[0] for r in hashed} and want


def test_edited_texts_stay_near_and_others_do_not(spark):
    rows = made_up_texts()
    pairs = [(i, text, text[:len(text) * 2 // 3] + dict(rows)[(i + 1) % len(rows)][:len(text) // 3], dict(rows)[(i + 7) % len(rows)]) for i, text in rows]
    frame = spark.createDataFrame(pairs, "doc_id long, text string, edited string, far string")
    found = lh.fingerprint(frame, lh.lexicon(documents(spark, rows)), ("text", "edited", "far"))
    near = found.select(lh.likeness(F.col("text"), F.col("edited")).alias("edited"), lh.likeness(F.col("text"), F.col("far")).alias("far"),
                        lh.likeness(F.col("text"), F.col("text")).alias("same")).collect()
    assert len(rows) == len(near) and all(r.same == 1 for r in near)
    assert sum(r.edited > r.far for r in near) > 0.95 * len(near)


def test_odd_texts_have_defined_fingerprints(spark):
    table = documents(spark)
    found = lh.fingerprint(table.withColumn("print", F.col("text")), lh.lexicon(table), ("print",)).select("text", lh.as_text(F.col("print")).alias("p"), "label").collect()
    by_text = {}
    for row in found:
        by_text.setdefault(row.text or "", set()).add(row.p)
    assert len(found) == len(TEXTS) and all(len(prints) == 1 and None not in prints for prints in by_text.values())
    empty = spark.createDataFrame([], SCHEMA)
    assert lh.fingerprint(empty, lh.lexicon(empty)).count() == 0
