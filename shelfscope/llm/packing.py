"""Packing documents into training sequences by the binary digits of their length.

A document of L tokens becomes L // 1024 full sequences and one sequence for
each binary digit of the rest: 1,300 tokens give 1024 + 256 + 16 + 4. Each
piece is a sequence of its own, so none crosses documents and none needs
padding; batches are drawn from pieces of one length (``sequence_length``).

Defined results: each document ends with one separator token, so a NULL or
empty text gives one piece of one token. Special-token strings inside a text
are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, functions as F

SEPARATOR = 0
LONGEST = 1024

WORDS = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


# Longer texts are searched for runs of white space that the word pattern can't take in one go.
LONG = 500_000
SPACES = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]++")


@cache
def encoder(ranks: str) -> tiktoken.Encoding:
    """The byte-level BPE whose tokens and ranks the file lists, one per line."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={})


def token_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The ids of a text of any kind and length.

    The last character of a run of white space belongs to the word behind it. So
    the text can be cut before that character without a change of ids, and the
    long run then ends its part.
    """
    if len(text) < LONG:
        return encoding.encode_ordinary(text)
    cuts = [run.end() - 1 for run in SPACES.finditer(text) if run.end() - run.start() > LONG // 2 and run.end() < len(text)]
    return [token for start, end in zip([0, *cuts], [*cuts, len(text)]) for token in encoding.encode_ordinary(text[start:end])]


def binary_pieces(length: int, longest: int = LONGEST) -> list[tuple[int, int]]:
    """Start and length of each piece: full ones first, then falling powers of two.

    ``longest`` must be a power of two.
    """
    out = [(start, longest) for start in range(0, length - longest + 1, longest)]
    start = len(out) * longest
    for power in reversed(range(longest.bit_length() - 1)):
        if (length - start) >> power & 1:
            out.append((start, 1 << power))
            start += 1 << power
    return out


def pack(documents: DataFrame, ranks: str | None = None, longest: int = LONGEST,
         with_ids: bool = True) -> DataFrame:
    """One row per sequence: its document, where it starts there, and its token ids.

    ``ranks`` is a file of BPE ranks on every machine, by default
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``. Without ``with_ids`` the
    ids are left out and only their checksum stays.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoder(ranks)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(text or "", encoding), SEPARATOR], "<u4")
                for start, length in binary_pieces(len(ids), longest):
                    piece = ids[start:start + length]
                    rows.append((doc_id, start, length, zlib.crc32(piece), len(ids),
                                 *((piece.astype("<i4"),) if with_ids else ())))
                held += len(ids)
                if held > 1 << 20:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
              + ", ids array<int>" * with_ids)
    names = [field.split()[0] for field in schema.split(", ")]
    # The ids travel as text columns do: a NULL id must not turn its batch into floats.
    pieces = (documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
              .mapInPandas(cut, schema.replace("doc_id long", "doc_id string")))
    return pieces.select(F.col("doc_id").cast("long").alias("doc_id"), *names[1:],
                         F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"),
                         F.col("length").alias("sequence_length"))
