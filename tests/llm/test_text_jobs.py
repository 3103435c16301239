import hashlib
import os
import re
import zlib

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from shelfscope.llm import chat, contamination, html_text, jobs, licenses, packing, pii, toxicity, url_filter
from tests.llm.tables import BASE, SCHEMA, TEXTS, documents, sort_key

PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_rank_encoder_gives_the_ids_of_the_tokenizer(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoder = packing.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert encoder.encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_binary_pieces_cover_every_length():
    for length in range(1, 3000):
        pieces = packing.binary_pieces(length)
        assert [s for s, _ in pieces] == list(np.cumsum([0] + [n for _, n in pieces])[:-1])
        assert sum(n for _, n in pieces) == length and all(n & (n - 1) == 0 and n <= 1024 for _, n in pieces)


def test_packed_sequences_give_back_every_document(spark):
    rows = packing.pack(documents(spark)).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    encoder = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = {(r.doc_id, r.start, r.doc_tokens): r for r in rows}
    for i, text in TEXTS:
        ids, at = [*encoder.encode_ordinary(text or ""), 0], 0
        while at < len(ids):
            piece = pieces[i, at, len(ids)]
            own = ids[at:at + piece.length]
            assert (piece.ids == own or (i, text) in [(9, TEXTS[11][1])]) and piece.offset == 0
            assert piece.ids != own or piece.ids_crc32 == zlib.crc32(np.array(own, "<u4"))
            at += piece.length
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0


def test_contamination_matches_a_plain_search(spark):
    words = BASE.split()
    items = [(1, " ".join(words[3:25])), (2, " ".join(words[20:32]).upper()), (3, "only once"), (4, None), (5, "..."),
             (None, " ".join(words[:11])), (6, "ΑΒΓ naïve"), (6, "a text without")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        own = re.findall(PLAIN_WORD, ascii_lower(text))
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at:at + size]), set()).add(item)
    wanted = []
    for i, text in TEXTS:
        own, hit, seen = re.findall(PLAIN_WORD, ascii_lower(text)), set(), set()
        for size in {*map(len, windows)}:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at:at + size])):
                    hit |= {*range(at, at + size)}
                    seen |= found
        wanted.append((i, len(own), len(hit), sorted(str(x) for x in seen if x is not None)))
    found = contamination.find_contamination(documents(spark), benchmark).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(map(tuple, found), key=sort_key) == sorted(wanted, key=sort_key)
    clean = contamination.drop_contaminated(documents(spark), benchmark)
    assert clean.columns == documents(spark).columns
    assert clean.count() == sum(hits == 0 for _, _, hits, _ in wanted)
    none = benchmark.where("false")
    assert contamination.find_contamination(documents(spark), none).where("n_hit = 0").count() == len(TEXTS)


def test_passages_are_found_wherever_they_start(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(n, " ".join(f"w{i}" for i in range(n)) + f" {passage} end") for n in (*range(85, 115), 190, 199, 200, 5000)]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = contamination.find_contamination(documents(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found) == [(n, n + 13, 12) for n, _ in rows]


PLAIN_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns(spark):
    # Invented addresses and numbers; the card and account numbers are published examples.
    parts = ["a@b.co%x@y.org.", "mail é.b+c@d-e.f.gh", "1.2.3.4.5.6.7.8", "300.1.1.1 0001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-9999", "+49.1", "+1234567890123456", "12 345", "4111 1111 1111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", "é" * 9,
             "GB82WEST12345698765432", "ssn 078-05-1120", "078-05-1120", "@", "1" * 9000, "a." * 9000]
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.permutation(parts)[:n])) for i, n in enumerate(rng.integers(0, len(parts), 60))] + [(99, None), (None, "x@y.zz")]
    found = {r.doc_id: r.pii for r in pii.find_pii(documents(spark, rows)).collect()}
    for i, text in rows:
        wanted = sorted((m.start(), n, m.end()) for n, (kind, pattern) in enumerate(PLAIN_KINDS.items())
                        for m in re.finditer(pattern, text or "") if plain_valid(kind, m[0]))
        assert [(s.start, s.rank, s.end) for s in found[i] if s.kind in PLAIN_KINDS] == wanted
        for kind, signs in (("iban", ("DE89", "GB82")), ("ssn", ("ssn 078-05-1120",))):
            assert (kind in {s.kind for s in found[i]}) == any(sign in (text or "") for sign in signs)


def test_context_counts_on_both_sides_and_for_whole_lists(spark):
    numbers = [f"{n}-45-6789" for n in range(123, 143)]  # made-up social-security numbers
    texts = ["SSN: " + ", ".join(numbers), " and ".join(numbers) + " (SSN)", f"{numbers[0]} (SSN)", f"SSN {numbers[0]} of Ann, {numbers[1]} of Bo",
             f"order {numbers[0]}, {numbers[1]}", f"SSN {numbers[0]}" + " far away" * 9 + f" {numbers[1]}"]
    found = {r.doc_id: r.pii for r in pii.find_pii(documents(spark, list(enumerate(texts)))).collect()}
    assert [len(found[i]) for i in range(len(texts))] == [20, 20, 1, 2, 0, 1]
    assert [texts[0][s.start:s.end] for s in found[0]] == numbers


def test_chat_logs_are_folded_and_read_back(spark):
    marks = r"<|end|> <\| <\\|x <|user|> \### Assistant: </turn> ok <"  # made-up text full of template marks
    log = [(1, 1, 0, "user|>", "delta", "Hel"), (1, 2, 0, "user|>", "delta", "lo"), (1, 3, 1, "assistant", "delta", "draft"),
           (1, 4, 1, "assistant", "regenerate", None), (1, 6, 1, "assistant", "delta", marks), (1, 5, 1, "assistant", "delta", "|"),
           (1, 9, 2, None, "delta", "old"), (1, 10, 2, None, "edit", "new"), (1, 11, 2, None, "delta", None), (None, 1, 0, "assistant", "delta", "")]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, role string, kind string, text string")
    chats = chat.format_chats(events)
    wanted = {1: [("user|>", "Hello"), ("assistant", "|" + marks), ("", "new")], None: [("assistant", "")]}
    back = {r.conv_id: [tuple(m) for m in r.messages] for r in chats.select("conv_id", chat.read_back(chats["formatted"]).alias("messages")).collect()}
    assert back == wanted
    for r in chat.digests(chats).collect():
        trained = "".join(t for role, t in wanted[r.conv_id] if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in wanted[r.conv_id]).encode()).hexdigest()
    assert chat.format_chats(events.where("false")).count() == 0


def test_visible_text_keeps_the_layout():
    page = """<head><title>no</title></head><body><h1>Top&amp;<i>most</i></h1><p>one<p hidden>two<p>three <b>four</b><br>five
      <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>name<th>n<tr><td>long name<td>1</table><div style="display: none">x</div><script>y<z</script>end < 3"""
    assert html_text.visible_text(page) == ("Top&most\n\none\n\nthree four\nfive\n\n- a\n- b\n  1. c\n\nname       n\nlong name  1\n\nend < 3")
    assert html_text.visible_text(None) == html_text.visible_text("<p hidden>x") == ""
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"
    assert html_text.visible_text("<a title='never closed>x</a> y") is not None


def test_only_hidden_elements_are_left_out():
    for shown in ('class="mt-2 hidden md:block"', 'title="the hidden truth"', "data-type=hidden", 'alt="style=display:none"', "aria-hidden=true"):
        assert html_text.visible_text(f"<p {shown}>a</p>") == "a"
    for unseen in ("hidden", 'class="x" HIDDEN=""', "style='color:red; Display : none'", "style=visibility:hidden", 'style="display:none!important"'):
        assert html_text.visible_text(f"<p {unseen}>a</p>b") == "b"


def test_tables_keep_what_lies_outside_their_cells():
    cells = "<td>a</td><td>b</td>"
    assert html_text.visible_text(f"<table><tr><form>{cells}</form></tr><tr>{cells}</tr></table>") == "a  b\na  b"
    assert html_text.visible_text(f"<table><tbody>one<form><tr>{cells}</tr></form><tr><b>two</b>{cells}</tr></tbody></table>") == "one\ntwo\na  b\na  b"
    assert html_text.visible_text(f"<table>{cells}<tr hidden><td>c</tr></table>") == "a  b"


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (None, None), (2, "")], "page_id long, html string")
    assert sorted(r.text for r in html_text.extract_text(pages).collect()) == ["", "", "a"]


def test_licenses_are_told_apart_by_wording(spark):
    rows = [(1, "intro\nLicensed under the Apache License, Version 2.0.\nend"), (2, "licensed under the apache license, version 1.1."),
            (3, "This work is licensed under the GNU General Public License,\nversion 2."), (4, "Licensed under CC BY-NC 4.0."), (5, "a licence to fish"),
            (6, None), (None, "Released under the MIT License."), (7, "Licensed under CC BY 4.0.\nReleased under the MIT License.")]
    found = licenses.find_licenses(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.license) for r in found), key=sort_key) == sorted(
        [(1, "Apache-2.0"), (2, "unknown"), (3, "GPL-2.0"), (4, "CC-BY-NC-4.0"), (None, "MIT"), (7, "CC-BY-4.0"), (7, "MIT")], key=sort_key)
    assert rows[0][1][found[0].start_char:found[0].end_char] == "Licensed under the Apache License, Version 2.0." or found[0].doc_id != 1


def test_licenses_of_every_family_are_named(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n")
    texts = {"This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"], "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
             "Licensed under the GNU Affero General Public License v3.": ["AGPL-3.0"], "Released under the ISC License.": ["ISC"], "Released under CC0 1.0.": ["CC0-1.0"],
             "This is free and unencumbered software released into the public domain.": ["Unlicense"], bsd: ["BSD-2-Clause"],
             bsd + "2. Neither the name of the holder may be used to endorse products.": ["BSD-3-Clause"], "Licensed under the Example Source License.": ["unknown"],
             "Released under the MIT License.\nThis work is licensed under the GNU General Public License,\nversion 2.": ["GPL-2.0", "MIT"]}
    docs = documents(spark, list(enumerate(texts)))
    found = licenses.find_licenses(docs).collect()
    assert [sorted(r.license for r in found if r.doc_id == i) for i in range(len(texts))] == list(texts.values())
    own = licenses.find_licenses(docs, {"Example": ("Licensed under the Example Source License.",)}).where("license = 'Example'")
    assert [r.doc_id for r in own.collect()] == [8]


def test_urls_follow_the_longest_rule_then_the_models(spark):
    good = [f"https://www.news-{w}.org/world/{w}" for w in ("alpha", "beta", "gamma", "delta", "sigma", "omega") * 20]
    bad = [f"http://casino-{w}.com/de/win/{w}" for w in ("alpha", "beta", "gamma", "delta", "sigma", "omega") * 20]
    odd = ["https://A.Example.ORG/es/1", "http://example.org/en/15?x", "http://example.org/en/2#/es/", "http://org.x/", None, "no scheme", "",
           "https://x.org", "https://news-omega.net/world/beta", "https://casino-beta.net/de/win/omega"]
    pages = spark.createDataFrame(list(enumerate(odd + good + bad)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert [found[i].rule for i in range(10)] == ["example.org/es/", "example.org/en/1", "org/", None, None, None, None, None, None, None]
    assert [(found[i].host, found[i].path) for i in (0, 1, 4, 5, 7)] == [("a.example.org", "/es/1"), ("example.org", "/en/15"), ("", ""), ("", ""), ("x.org", "")]
    assert [found[i].verdict for i in (0, 1, 2, 8, 9)] == ["block", "block", "allow", "allow", "block"]
    assert url_filter.judge_urls(pages.where("false"), jobs.URL_RULES).count() == 0


def test_toxicity_finds_unseen_documents_and_spellings(spark):
    rng = np.random.default_rng(5)
    common = [a + b for a in ("ta", "re", "mo", "li", "su", "ko") for b in ("ran", "del", "vis", "pon", "cat", "lum")]
    insults = ["blorgface", "snarkwit", "grumblehead"]  # invented insults

    def text(toxic, words):
        own = list(rng.choice(common, rng.integers(5, 200)))
        return " ".join(own + [rng.choice(words)] if toxic else own)

    truth = [i % 3 == 0 for i in range(600)]
    docs = documents(spark, [(i, text(t, insults)) for i, t in enumerate(truth)] + [(None, None)])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth[:400])] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert np.array_equal(toxicity.fit(docs.unionByName(docs), labels).weights, model.weights)
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(score) == 601 and score[None] < 0.5
    assert np.mean([(score[i] >= 0.5) == truth[i] for i in range(400, 600)]) > 0.95
    misspelt = toxicity.score_texts(np.array([text(True, ["blorgfacce", "snarkwitt"]) for _ in range(50)]), model)
    assert (misspelt >= 0.5).mean() > 0.8
    none = toxicity.fit(docs, labels.where("false"))
    assert toxicity.score_toxicity(docs, none).where("toxicity < 0.5").count() == 601
