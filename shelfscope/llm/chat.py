"""Chat logs rebuilt from events and rendered as training text with a loss mask.

A log row says what happened to a message: ``delta`` appends text, ``edit``
replaces all text so far, ``regenerate`` clears it so that new deltas follow.
Events are ordered by ``seq`` within a conversation and folded into the final
messages, which are ordered by ``turn``.

A message becomes ``<|role|>text<|end|>`` and a line feed. Inside texts ``<|``
becomes ``<\\|``, and a backslash more goes into strings that look like that
already, so the texts can be read back exactly.

Defined results: a NULL text counts as empty, a NULL role too. Events that
agree in ``seq`` are ordered by kind and text. A conversation without events
does not appear; a NULL conversation id is a conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TRAINED_ROLE = "assistant"
_ROLE_SIGNS = (("%", "%25"), ("<", "%3C"), ("|", "%7C"), (">", "%3E"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def role_name(role: Column) -> Column:
    """A role without the signs that end a header."""
    for sign, code in _ROLE_SIGNS:
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def role_from_name(name: Column) -> Column:
    for sign, code in reversed(_ROLE_SIGNS):
        name = F.replace(name, F.lit(code), F.lit(sign))
    return name


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``turn``, ``role``, ``text``) of a log with ``seq``, ``kind`` and ``text`` besides."""
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")))
    folded = events.groupBy("conv_id", "turn").agg(log.alias("log"))
    # Nothing before the last edit or regeneration counts; a regeneration itself has no text.
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1)))
    texts = F.transform(F.slice("log", last, F.size("log")), lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    return folded.select("conv_id", "turn", F.coalesce(F.element_at("log", -1)["role"], F.lit("")).alias("role"),
                         F.array_join(texts, "").alias("text"))


def render(messages: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: its text in ``segments``, each with whether the loss counts there (``trained``)."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def parts(message: Column) -> Column:
        return F.array(segment(F.concat(F.lit("<|"), role_name(message["role"]), F.lit("|>")), F.lit(False)),
                       segment(escape(message["text"]), message["role"] == trained_role),
                       segment(F.lit("<|end|>\n"), F.lit(False)))

    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_chats(events: DataFrame) -> DataFrame:
    """Fold a log and render it: ``conv_id``, the whole text ``formatted`` and its ``segments`` with the loss mask."""
    return render(fold_events(events)).select("conv_id", formatted(F.col("segments")).alias("formatted"), "segments")


def read_back(text: Column) -> Column:
    """The messages (``role``, ``text``) of a formatted conversation."""
    pieces = F.filter(F.split(text, r"<\|"), lambda _, i: i % 2 == 1)

    def message(piece: Column) -> Column:
        end = F.locate("|>", piece)
        return F.struct(role_from_name(F.substring(piece, F.lit(1), end - 1)).alias("role"),
                        unescape(F.substring(piece, end + 2, F.length(piece))).alias("text"))

    return F.transform(pieces, message)


def digests(chats: DataFrame) -> DataFrame:
    """Checks a rendered table by reading it back: turns and trained text of each conversation, as digests."""
    turns = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
    return chats.withColumn("messages", read_back(F.col("formatted"))).withColumn("trained", trained).select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
