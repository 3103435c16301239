import hashlib
import re

import zstandard
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shelfscope.llm import infill, jobs
from tests.llm.tables import SCHEMA, TEXTS, documents, sort_key

LINES = r"[^\n]*\n|[^\n]+"
# Made-up texts: lines of several kinds, one that holds a mark, and one long enough for several frames.
ROWS = TEXTS + [(20, "one\ntwo\n\nfour"), (21, "a <S> b\nc"), (22, "line é\n" * 40_000), (23, "\n\n\n"), (24, "x" * 150_000 + "\nend\n")]


def plain_version(doc_id, text):
    text = text or ""
    lines = re.findall(LINES, text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, text
    if order % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_match_a_plain_version(spark):
    done = infill.fill_in_middle(infill.store(documents(spark, ROWS)))
    rows = done.select("doc_id", "stored.n_lines", "form", "rearranged.prefix_chars", "rearranged.middle_chars",
                       infill.read_text("rearranged.frames"), "label").collect()
    assert sorted((tuple(r)[:6] for r in rows), key=sort_key) == sorted((plain_version(*row) for row in ROWS), key=sort_key)
    assert {r.label for r in rows} == {"l"}
    assert infill.fill_in_middle(infill.store(spark.createDataFrame([], SCHEMA))).count() == 0


def test_digests_are_those_of_the_texts(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.infill_texts(spark, str(tmp_path)).select("doc_id", "output_sha256", "restored_sha256").collect()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    want = [(i, sha(plain_version(i, text)[-1]), sha(text)) for i, text in ROWS]
    assert sorted(map(tuple, found), key=sort_key) == sorted(want, key=sort_key)


def test_frames_are_one_stream_and_only_cut_ones_change():
    text = "".join(f"line {i}\n" for i in range(60_000))
    frames, lines, chars, n_lines, _ = infill.store_text(text)
    stored = infill.StoredText(frames, lines, chars, n_lines)
    made, before, middle = infill.rearrange(stored, "psm", 20_000, 20_001)
    assert len(frames) > 5 and len(set(frames) - set(made)) == 1
    stream = zstandard.ZstdDecompressor().stream_reader(b"".join(made), read_across_frames=True).read().decode()
    assert stream == f"<P>{text[:before]}<S>{text[before + middle:]}<M>{text[before:before + middle]}"


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab\né")), st.integers(0, 9), st.integers(0, 9), st.sampled_from(["psm", "spm"]))
def test_every_cut_can_be_undone(text, one, two, form):
    *stored, _ = infill.store_text(text)
    first, second = sorted((min(one, stored[-1]), min(two, stored[-1])))
    frames, _, _ = infill.rearrange(infill.StoredText(*stored), form, first, second)
    assert "".join(map(infill.unpack, infill.restored(frames, form))) == text


def test_shares_of_forms(spark):
    ids = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    counts = {r["form"]: r["count"] for r in infill.fill_in_middle(infill.store(ids), 3, 50, 25).groupBy("form").count().collect()}
    assert abs(counts["plain"] - 2000) < 200 and abs(counts["spm"] - 500) < 120
