"""Document fingerprints that survive edits: hashes of a text's terms in random parts of a lexicon.

The lexicon holds the terms that are neither too common nor too rare: those in a
band of document frequencies, counted over the whole corpus. It is divided at
random into subsets. For each subset, a text's distinct terms in it are sorted
and hashed. An edit changes only the hashes of the subsets whose terms it
touches, so two texts are as alike as the share of equal hashes.

Long texts have terms in every subset, and any edit would change all hashes.
Their subsets are thinned: each step halves the lexicon, until a text has at most
``TERMS`` terms left. A fingerprint holds its own step and the next, so that texts
of similar length always share one.

The lexicon's size is bounded whatever the corpus: with ``d`` distinct terms in an
average text, at most ``d / least`` terms can each be in a share ``least`` of all texts.
So every task holds it whole, and texts are fingerprinted where they lie.

Defined results: a NULL text counts as empty. A text without any lexicon term is
alike only to texts with the same terms. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from shelfscope.session import shared_dir

LEAST, MOST = 1 / 100, 1 / 5  # shares of texts that a lexicon term is in
TERMS = 64
SUBSET_BITS = 7
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # outside ASCII, every character counts as a letter


def terms(text: Column) -> Column:
    """64-bit hashes of a text's distinct words, in order."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD)
    return F.sort_array(F.array_distinct(F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))))


def lexicon(documents: DataFrame, least: float = LEAST, most: float = MOST) -> Column:
    """Terms that are in a share from ``least`` to ``most`` of all texts, as one value for all tasks."""
    shared_dir(documents.sparkSession)
    total = documents.count()
    found = documents.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    kept = found.where(F.col("texts").between(least * total, most * total)).agg(F.sort_array(F.collect_list("term")).alias("lexicon"))
    return kept.checkpoint().scalar()


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def subset_hashes(found: Column) -> Column:
    """One number for each subset that has terms: the subset and 16 bits of their hash.

    A term's first bits name its subset, so sorted terms of one subset stand together.
    """
    def of(subsets: Column) -> Column:
        firsts = F.transform(F.array_distinct(subsets), lambda subset: F.array_position(subsets, subset).cast("int"))
        return once(firsts, lambda starts: F.transform(starts, lambda start, i: (
            subsets[start - 1] * 65536 + F.pmod(F.xxhash64(F.slice(
                found, start, F.coalesce(F.get(starts, i + 1), F.size(found) + 1) - start)), F.lit(65536))).cast("int")))

    return once(F.transform(found, lambda term: F.shiftrightunsigned(term, 64 - SUBSET_BITS)), of)


def fingerprint(texts: DataFrame, lexicon: Column, columns: Sequence[str] = ("text",)) -> DataFrame:
    """``texts`` with a fingerprint in place of each of the text ``columns``."""
    own = texts.withColumns({column: terms(F.col(column)) for column in columns})
    found = own.withColumns({column: F.struct(F.array_intersect(lexicon, column).alias("found"), F.xxhash64(column).alias("whole")) for column in columns})
    return found.withColumns({column: once(F.col(column), _hashed) for column in columns})


def _hashed(text: Column) -> Column:
    found = text["found"]
    step = F.coalesce(F.greatest(F.lit(0), F.ceil(F.log2(F.size(found) / TERMS))), F.lit(0)).cast("int")

    def thinned(step: Column) -> Column:
        return once(F.pow(F.lit(2), step).cast("long"), lambda every: once(F.filter(found, lambda term: term % every == 0), subset_hashes))

    return once(step, lambda step: F.struct(step.alias("step"), thinned(step).alias("hashes"), thinned(step + 1).alias("thinner"), text["whole"].alias("whole")))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets in which either text has terms, from 0 to 1."""
    def share(a: Column, b: Column) -> Column:
        subsets = [F.transform(own, lambda value: F.shiftright(value, 16)) for own in (a, b)]
        return F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(*subsets)))

    ahead = one["step"] - other["step"]
    alike = (F.when(ahead == 0, share(one["hashes"], other["hashes"])).when(ahead == 1, share(one["hashes"], other["thinner"]))
             .when(ahead == -1, share(one["thinner"], other["hashes"])))
    return F.coalesce(alike, (one["whole"] == other["whole"]).cast("double"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits: step, hashes, and those of the next step."""
    def digits(hashes: Column) -> Column:
        return F.array_join(F.transform(hashes, lambda value: F.lpad(F.hex(value), 6, "0")), "")

    alone = F.when(F.size(fingerprint["hashes"]) == 0, F.hex(fingerprint["whole"]))
    return F.lower(F.concat_ws("-", F.hex(fingerprint["step"]), F.coalesce(alone, digits(fingerprint["hashes"])), digits(fingerprint["thinner"])))
