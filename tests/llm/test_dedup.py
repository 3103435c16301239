import hashlib
import re

import numpy as np
import pytest
import xxhash

from shelfscope.llm import exact_dedup, simhash
from tests.llm.tables import SCHEMA, TEXTS, documents, sort_key


def test_every_key_of_a_perfect_hash_has_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    index = exact_dedup.PerfectHash(keys)
    assert sorted(index.slots(keys)) == list(range(5000))
    assert len(index.slots(keys[:0])) == 0
    assert (exact_dedup.PerfectHash(keys[:0]).slots(keys) == -1).all()


def expected_groups():
    same = {}
    for i, t in TEXTS:
        same.setdefault(t or "", []).append(i)
    return same


def test_largest_id_of_equal_texts_stays(spark):
    found = exact_dedup.find_repeats(documents(spark)).select("doc_id", "keep_id", "group_size", "digest").collect()
    wanted = []
    for i, t in TEXTS:
        ids = expected_groups()[t or ""]
        largest = max((x for x in ids if x is not None), default=None)
        wanted.append((i, largest, len(ids), hashlib.sha256((t or "").encode()).digest()))
    assert sorted(((r[0], r[1], r[2], bytes(r[3])) for r in found), key=sort_key) == sorted(wanted, key=sort_key)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = documents(spark)
    kept = exact_dedup.drop_repeats(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.text or "" for r in rows) == sorted(expected_groups())
    assert {r.lang for r in rows} == {"en"}


def test_known_texts_go_and_new_ones_are_grouped(spark):
    old = documents(spark, [(100, "known"), (101, "known too")])
    history = exact_dedup.catalogue(exact_dedup.digests(old))
    new = documents(spark, [(200, "known"), (201, "new"), (202, "new"), (203, "KNOWN")])
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.find_repeats(new, history).collect()}
    assert found == {200: (100, False), 201: (202, False), 202: (202, True), 203: (203, True)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_a_plain_search(spark):
    found = [r for r in simhash.near_duplicates(documents(spark)).collect()]
    assert len(found) == len(TEXTS)
    codes = [plain_fingerprint(t) for _, t in TEXTS]
    assert sorted(r.code % 2**64 for r in found) == sorted(codes)
    group = list(range(len(codes)))
    for _ in codes:
        group = [min(group[j] for j in range(len(codes)) if (codes[i] ^ codes[j]).bit_count() <= 3) for i in range(len(codes))]
    smallest = {}
    for (i, _), g in zip(TEXTS, group):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    wanted = [(i, c, smallest.get(g)) for (i, _), c, g in zip(TEXTS, codes, group)]
    assert sorted(((r.doc_id, r.code % 2**64, r.component_id) for r in found), key=sort_key) == sorted(wanted, key=sort_key)


@pytest.mark.parametrize("spread", [4, 12, 64])
def test_index_finds_the_groups_of_a_full_comparison(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 2**63, 5).astype(np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, spread, (900, 3)).astype(np.uint64), axis=1)
    codes = np.unique(np.concatenate([centres, centres[rng.integers(0, 5, 900)] ^ flips]))
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3)
    plain = simhash.merge(np.arange(len(codes)), a, b)
    got = simhash.link(codes)
    assert len(set(zip(plain, got))) == len(set(plain)) == len(set(got))


def test_chains_are_followed_to_their_end(spark):
    codes = [(1 << k) - 1 for k in range(0, 60, 3)]
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    found = simhash.connect(simhash.fingerprint_links(frame)).collect()
    assert {r.node for r in found} == set(codes) - {0} and {r.hub for r in found} == {0}


def test_one_document_of_each_near_group_stays(spark):
    rows = [(3, "one two three four five"), (1, "One two three four five"), (2, "six seven eight nine ten"), (2, "six seven eight nine ten")]
    kept = simhash.drop_near_duplicates(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for drop in (exact_dedup.drop_repeats, simhash.drop_near_duplicates):
        assert drop(none).count() == 0 and drop(none).columns == none.columns
