"""Personal data in texts: regular expressions, checksums and context words.

Patterns propose spans, validators confirm them (Luhn for cards, mod-97 for
bank accounts, length and variety of characters for secrets, number ranges and
digit counts for the rest), and words that stand shortly before or after a span raise its score. The members of a list
share the words at both its ends. Everything runs as column expressions.

Defined results: NULL counts as the empty text. Spans of one kind never
overlap; spans of different kinds may. Offsets count code points, ends are
exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

CONTEXT_CHARS = 40
# What may stand between two members of a list.
LISTED = r"(?i)^[^\p{L}\p{N}]*+(?:(?:and|or|und|oder|et|ou|y|o)[^\p{L}\p{N}]++)?$"


@dataclass(frozen=True)
class Kind:
    """A pattern, what a match needs, words that support it, and its score without them.

    ``hint`` is a cheap test that a text must pass to be searched at all.
    """

    name: str
    pattern: str
    hint: str
    context: str
    score: float = 0.6
    least: float = 0.0


# What is assigned to such a name, or follows "Bearer", may be a secret.
SECRET_NAME = r"""(?i:key|token|secret|passwo?r?d|pwd|passphrase)["']?[\x20\t]{0,4}[:=][\x20\t]{0,4}["']?|(?i:bearer)\x20{1,4}"""
SECRET_CHARS = "[A-Za-z0-9+/_~-]"

# A repetition that can't match in another way is possessive (``++``), which keeps Java from
# recursing on long runs. The start is tied to the start of a run, or to the end of the last
# match, so that a long run is read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         "mail|contact|write|schreib|correo|courriel", 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         r"\bip\b|address|server|host|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", r"[0-9](?:[\x20-]?[0-9]){11}", "card|visa|credit|karte|carte|tarjeta", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", "phone|call|tel|mobile|fax|ruf", 0.7),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}",
         "iban|account|bank|konto|compte|cuenta", 0.9),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]",
         r"\bssn\b|social security", 0.3, 0.5),
    Kind("secret", rf"(?<!{SECRET_CHARS})(?={SECRET_CHARS}{{16}})(?<={SECRET_NAME}){SECRET_CHARS}++", SECRET_NAME,
         "api|auth|access|credential|private|secret", 0.7),
)


def digit_sum_ok(digits: Column) -> Column:
    """Luhn: from the right, every second digit counts double, less nine above nine."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighed = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def account_ok(account: Column) -> Column:
    """Mod-97: country and check digits go last, letters count 10 to 35, the rest must be one."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = F.transform(moved, lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(value, F.lit(0), lambda a, v: F.when(v > 9, a * 100 + v).otherwise(a * 10 + v) % 97) == 1


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), digit_sum_ok(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return account_ok(match)
    if kind == "secret":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(match, ""))) >= 8)
    return F.lit(True)


def beside(found: Column, gaps: Column, after: bool) -> Column:
    """The text just before each match, or just after it, whatever other matches it holds.

    ``gaps`` has the text between each match and the one before it, or after it.
    Members of a list all get the text beside the whole list.
    """
    pairs = F.arrays_zip(found.alias("match"), gaps.alias("gap"))
    start = F.struct(F.lit(None).cast("string").alias("last"), F.lit("").alias("side"), F.array().cast("array<string>").alias("sides"))

    def step(acc: Column, pair: Column) -> Column:
        near = F.coalesce(acc["last"], F.lit(""))
        wider = (F.left(F.concat(pair["gap"], near, acc["side"]), F.lit(CONTEXT_CHARS)) if after
                 else F.right(F.concat(acc["side"], near, pair["gap"]), F.lit(CONTEXT_CHARS)))
        side = F.when(acc["last"].isNotNull() & pair["gap"].rlike(LISTED), acc["side"]).otherwise(wider)
        return F.struct(pair["match"].alias("last"), side.alias("side"), F.concat(acc["sides"], F.array(side)).alias("sides"))

    sides = F.aggregate(F.reverse(pairs) if after else pairs, start, step, lambda acc: acc["sides"])
    return F.reverse(sides) if after else sides


def matches(text: Column, kind: Kind) -> Column:
    """Array of ``start``, ``end``, ``match`` and the text ``around`` it, for every match of the pattern.

    Splitting at the pattern gives what lies between the matches, and the
    lengths of both give the offsets.
    """
    parts = F.struct(F.split(text, kind.pattern).alias("between"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(
        "array<struct<start:bigint,end:bigint,match:string,around:string>>").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        first = acc["at"] + F.length(pair["gap"])
        span = F.struct(first.alias("start"), (first + F.length(pair["match"])).alias("end"), pair["match"].alias("match"),
                        F.lower(F.concat_ws(" ", pair["before"], pair["after"])).alias("around"))
        return F.struct(span["end"].alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def spans(part: Column) -> Column:
        found, between = part["found"], part["between"]
        gaps, next_gaps = F.slice(between, F.lit(1), F.size(found)), F.slice(between, F.lit(2), F.size(found))
        pairs = F.arrays_zip(found.alias("match"), gaps.alias("gap"), beside(found, gaps, False).alias("before"),
                             beside(found, next_gaps, True).alias("after"))
        return F.aggregate(pairs, start, step, lambda acc: acc["spans"])

    # A lambda's argument is computed once, however often it is used.
    return F.element_at(F.transform(F.array(parts), spans), 1)


def confirmed(text: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind whose match is valid and whose score suffices."""

    def judge(m: Column) -> Column:
        near = F.when(m["around"].rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(F.lit(1.0), F.lit(kind.score) + near).alias("score"))

    spans = F.filter(F.transform(F.filter(matches(text, kind), lambda m: valid(kind.name, m["match"])), judge),
                     lambda s: s["score"] >= kind.least)
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>")
    return F.when(text.rlike(kind.hint), spans).otherwise(none)


def pii_spans(text: Column) -> Column:
    """All confirmed spans of a text, by start and then in the order of ``KINDS``."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(confirmed(text, rank, kind) for rank, kind in enumerate(KINDS))))


def find_pii(documents: DataFrame, column: str = "pii") -> DataFrame:
    """All rows of ``documents`` with one more column, an array of spans: ``start``, ``end``, ``kind``, ``score``."""
    return documents.withColumn(column, pii_spans(F.col("text")))


def span_list(spans: Column) -> Column:
    """The spans as text, ``kind:start:end`` with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
