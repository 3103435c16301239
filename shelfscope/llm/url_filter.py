"""Allow or block URLs: by rules where one fits, else by two character models.

The URLs that the rules decide are the training data. Two smoothed Markov
models of variable order, one of allowed and one of blocked URLs, give every
other URL the difference of their log-likelihoods per character. The models are
a table of n-grams with their counts, which grows with the URLs, and URLs are
scored by a join with it. The threshold is set on a fifth of the decided URLs
that the models have not seen.

Defined results: a URL that is NULL or has no ``://`` has an empty host and
path; no rule fits it. Repeated rows are judged alike, and each counts in
training. URLs that a rule decides have no score, but for those that set the
threshold. Without decided URLs of both kinds, all scores are 0 and the rest is
allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

ORDER = 6  # characters per n-gram, the last one given those before it
EDGE = "\x01"  # stands before and after each address
ALPHABET = 256  # a character that a model never saw is as likely as one of so many
STEPS = 100  # thresholds tried per unit of score
COMMON = 1_000  # a key with more than this part of all rows is looked up without a shuffle


def host(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``: ``rule`` and its ``verdict``, or NULL.

    A rule is a host, which stands for all its subdomains too, and the start of
    a path, such as ``example.org/news/``.
    """
    out = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        name, slash, rest = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def ngrams(address: Column) -> Column:
    """All n-grams of a text, one per character and one for its end."""
    marked = F.concat(F.lit(EDGE * (ORDER - 1)), F.translate(address, EDGE, " "), F.lit(EDGE))

    def cut(chars: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(chars) - ORDER), lambda i: F.concat(*(F.get(chars, i + n) for n in range(ORDER))))

    # A lambda's argument is computed once, however often it is used.
    return F.element_at(F.transform(F.array(F.split(marked, "")), cut), 1)


def count_ngrams(addresses: DataFrame) -> DataFrame:
    """Every n-gram up to ``ORDER`` characters: how often allowed and blocked URLs have it, and what follows its context in all.

    ``addresses`` has ``address`` and the numbers of rows ``allowed`` and ``blocked``.
    """
    sums = [F.sum(kind).alias(kind) for kind in ("allowed", "blocked")]
    longest = addresses.select(F.explode(ngrams(F.col("address"))).alias("gram"), "allowed", "blocked").groupBy("gram").agg(*sums)
    every = longest.select(F.explode(F.array(*(F.right("gram", F.lit(n)) for n in range(1, ORDER + 1)))).alias("gram"), "allowed", "blocked")
    # A context has at most as many rows as there are characters.
    context = Window.partitionBy(F.left("gram", F.length("gram") - 1))
    return every.groupBy("gram").agg(*sums).withColumns({
        f"{kind}_{name}": F.sum(value).over(context) for kind in ("allowed", "blocked")
        for name, value in (("all", F.col(kind)), ("different", (F.col(kind) > 0).cast("long")))})


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Allowed minus blocked log-likelihood of the last character of each ``gram`` of full length, given the others.

    Witten-Bell smoothing: a context passes on to the next shorter one as much
    weight as it has had different characters after it.
    """
    known = None
    for order in range(1, ORDER + 1):
        own = counts.where(F.length("gram") == order)
        if known is None:
            own = own.withColumns({"allowed_shorter": F.lit(1 / ALPHABET), "blocked_shorter": F.lit(1 / ALPHABET)})
        else:
            own = own.withColumn("shorter", F.right("gram", F.lit(order - 1))).join(known, "shorter")
        chances = [F.when(F.col(f"{kind}_all") > 0, (F.col(kind) + F.col(f"{kind}_different") * F.col(f"{kind}_shorter"))
                          / (F.col(f"{kind}_all") + F.col(f"{kind}_different"))).otherwise(F.col(f"{kind}_shorter")).alias(f"{kind}_shorter")
                   for kind in ("allowed", "blocked")]
        known = own.select(F.col("gram").alias("shorter"), *chances)
    return known.select(F.col("shorter").alias("gram"), (F.log("allowed_shorter") - F.log("blocked_shorter")).alias("ratio"))


def look_up(rows: DataFrame, values: DataFrame, frequent: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``values``, which has each key once; a few keys may hold most of the rows.

    ``frequent`` lists those keys. Their values are sent to all tasks.
    """
    few, rest = F.broadcast(values.join(F.broadcast(frequent), key, "left_semi")), rows.join(F.broadcast(frequent), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(values, key))


def frequent_keys(counted: DataFrame, key: str) -> DataFrame:
    """Keys with more than a thousandth of all rows, so fewer than a thousand. ``counted`` has each key with its number of rows ``n``."""
    least = (counted.agg(F.sum("n")).first()[0] or 0) / COMMON
    return counted.where(F.col("n") > least).select(key)


def scores(addresses: DataFrame) -> DataFrame:
    """``key`` and ``score`` of the addresses that are ``asked`` for, by models of the others."""
    asked = addresses.where("asked")
    kinds = addresses.agg(F.sum("allowed"), F.sum("blocked")).first()
    if not all(kinds):
        return asked.select("key", F.lit(0.0).alias("score"))
    ratios = likelihood_ratios(count_ngrams(addresses).checkpoint())
    places = asked.select("key", F.explode(ngrams(F.col("address"))).alias("gram"))
    found = look_up(places, ratios, frequent_keys(places.groupBy("gram").agg(F.count("*").alias("n")), "gram"), "gram")
    return found.groupBy("key").agg(F.round(F.avg("ratio"), 9).alias("score"))


def threshold(scored: DataFrame) -> float:
    """The score that best separates allowed from blocked URLs, both kinds weighing the same. ``n`` is the number of rows."""
    step = F.floor(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")) * STEPS)
    bins = (scored.groupBy(step.alias("step")).agg(F.sum(F.when(F.col("blocks"), F.col("n")).otherwise(0)).alias("blocked"), F.sum("n").alias("n"))
            .toPandas().sort_values("step"))  # 4,001 rows at most
    blocked, allowed = bins["blocked"].to_numpy(), (bins["n"] - bins["blocked"]).to_numpy()
    if not blocked.sum() or not allowed.sum():
        return 0.0
    right = np.append(0, np.cumsum(blocked / blocked.sum() - allowed / allowed.sum()))
    return float(np.append(bins["step"], bins["step"].iloc[-1] + 1)[right.argmax()] / STEPS)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, ``score`` and ``verdict`` of every page."""
    rows = (pages.select("page_id", "url").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
            .withColumn("fit", fitting_rule(rules)).withColumn("address", F.concat("host", "path"))
            .withColumn("key", F.unhex(F.md5(F.col("address").cast("binary")))))
    # Rows of one address have the same rule, so each address is either learnt from or asked for.
    decided, unseen = F.col("fit").isNotNull(), F.crc32(F.col("address").cast("binary")) % 5 == 0
    blocks = F.coalesce(F.col("fit.verdict") == "block", F.lit(False))
    addresses = (rows.groupBy("key").agg(F.any_value("address").alias("address"), F.any_value(decided).alias("decided"), F.any_value(blocks).alias("blocks"),
                                         F.any_value((~decided | unseen) & (F.col("address") != "")).alias("asked"), F.count("*").alias("n"))
                 .withColumns({"allowed": F.when(F.expr("decided and not asked and not blocks"), F.col("n")).otherwise(0),
                               "blocked": F.when(F.expr("decided and not asked and blocks"), F.col("n")).otherwise(0)})).checkpoint()
    scored = scores(addresses).checkpoint()
    least = threshold(addresses.where("decided and asked").join(scored, "key"))
    known = rows.where(~decided & (F.col("address") != "")).select("page_id", "host", "path", "key")
    judged = look_up(known, scored, frequent_keys(addresses.where("not decided"), "key"), "key")
    others = rows.where(decided | (F.col("address") == ""))
    columns = ["page_id", "host", "path", "rule", "verdict", "score"]
    return (judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.when(F.col("score") >= least, "allow").otherwise("block")}).select(columns)
            .unionByName(others.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), "fit.verdict", F.when(~decided, 0.0).alias("score"))
                         .withColumn("verdict", F.coalesce("verdict", F.lit("allow" if least <= 0 else "block")))))
