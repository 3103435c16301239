"""One job per operator, over the tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.llm import contamination, exact_dedup, html_text, infill, licenses, packing, pii, simhash, toxicity, url_filter

# Which hosts and paths to take or leave, where that is settled.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    return packing.pack(table(spark, folder, "documents"), with_ids=False)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which id stays for its text."""
    found = exact_dedup.find_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen a fifth of the labels."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.fit(documents, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items those are from."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = pii.find_pii(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "pii")
    usual = ("email", "ip", "card", "phone")
    kinds = F.transform("pii", lambda s: s["kind"])
    counts = [(F.size("pii") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in usual]
    base = F.filter("pii", lambda s: s["kind"].isin(*usual))
    return found.select("doc_id", *counts, F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                        pii.span_list(F.col("pii")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(table(spark, folder, "pages")).select("page_id", "text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged for infilling, with digests of the result and of the text rebuilt from it."""
    done = infill.fill_in_middle(infill.store(table(spark, folder, "documents").select("doc_id", "text")))
    return (done.withColumn("digests", infill.digests("rearranged.frames", "form"))
            .select("doc_id", F.col("stored.n_lines").alias("n"), "form", "rearranged.prefix_chars", "rearranged.middle_chars", "digests.*"))
