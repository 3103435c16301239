"""Character models of URLs against a plain implementation."""

import math
from collections import Counter, defaultdict

import pytest

from shelfscope.llm import url_filter


def plain_score(address, allowed, blocked):
    """Mean log-likelihood difference, with counts in dictionaries."""
    edge, order = url_filter.EDGE, url_filter.ORDER

    def model(texts):
        after = defaultdict(Counter)
        for text, n in texts:
            marked = edge * (order - 1) + text + edge
            for i in range(order - 1, len(marked)):
                for back in range(order):
                    after[marked[i - back:i]][marked[i]] += n
        return after

    def chance(after, context, char):
        shorter = chance(after, context[1:], char) if context else 1 / url_filter.ALPHABET
        own = after.get(context)
        return (own[char] + len(own) * shorter) / (own.total() + len(own)) if own else shorter

    models = [model(texts) for texts in (allowed, blocked)]
    marked = edge * (order - 1) + address + edge
    logs = [[math.log(chance(m, marked[i - order + 1:i], marked[i])) for i in range(order - 1, len(marked))] for m in models]
    return sum(a - b for a, b in zip(*logs)) / len(logs[0])


def test_scores_match_plain_models(spark):
    allowed = [("a.org/news", 3), ("b.org/%D0%BF/1", 1), ("новости.org/я", 2), ("x" * 3000, 1)]
    blocked = [("casino.com/WIN", 2), ("a.com/de/1_1", 1), ("😀.com/😀", 1)]
    asked = ["a.org/news", "a.org/win", "casino.net", "новости.com", "😀", "q", "z" * 2000, "%D0%BF%D0%B0", "%D0%BF%D0%B1"]
    rows = [(str(i), a, False, n, 0) for i, (a, n) in enumerate(allowed)] + [(f"b{i}", a, False, 0, n) for i, (a, n) in enumerate(blocked)]
    rows += [(f"q{i}", a, True, 0, 0) for i, a in enumerate(asked)]
    addresses = spark.createDataFrame(rows, "key string, address string, asked boolean, allowed long, blocked long")
    found = {r.key: r.score for r in url_filter.scores(addresses).collect()}
    assert len(found) == len(asked)
    for i, address in enumerate(asked):
        assert found[f"q{i}"] == pytest.approx(plain_score(address, allowed, blocked), abs=1e-8)


def test_a_url_with_most_rows_keeps_them_all(spark):
    urls = ["http://hot.net/x"] * 3000 + [f"http://site{i}.org/{i}" for i in range(50)] + [f"http://x{i}.com/de/{i}" for i in range(50)] + [None, "", "no scheme"] * 5
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge_urls(pages, (("org/", "allow"), ("com/de/", "block"))).collect()
    assert sorted(r.page_id for r in found) == list(range(len(urls)))
    assert len({(r.verdict, r.score) for r in found if r.host == "hot.net"}) == 1
    assert {r.verdict for r in found} <= {"allow", "block"}
