"""License notices in documents, found by conditional compression.

Lines with words that licenses use are candidate blocks. A block is compressed
with each known notice as a raw dictionary; the notice that saves most is the
likely one. Since a notice for another version saves nearly as much, the winner
must also agree in wording: the words missing from it are listed, and a number
or a license's name must not be among them.

Defined results: a document without a notice has no row, one with several has
several, also where one line names them ("MIT or Apache-2.0"). A notice that fits no known license is ``unknown``. NULL and empty
texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

CUES = "licen[sc]e|copyright|permission is hereby|permission to use|redistribut|warrant|public domain|creativecommons|under cc"
# What makes a block a notice even if no known license fits.
GRANT = (r"(?:licen[sc]ed|released|distributed|available|published|covered|governed|provided)\s+(?:under|by)\b[^.]*\blicen[sc]e|licen[sc]ed\s+under"
         r"|subject\s+to\s+[^.]*\blicen[sc]e|permission\s+(?:is\s+hereby\s+granted|to\s+use)|redistribution\s+and\s+use|spdx-license-identifier")
UNKNOWN = "unknown"

# The names of each license in running text.
TITLES = {
    "Apache-2.0": ("Apache License, Version 2.0",), "MIT": ("MIT License",), "ISC": ("ISC License",), "0BSD": ("Zero-Clause BSD License", "0BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License",), "BSD-3-Clause": ("BSD 3-Clause License",), "BSD-4-Clause": ("BSD 4-Clause License",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"), "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1"), "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"), "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "MPL-1.1": ("Mozilla Public License, version 1.1",), "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "EPL-1.0": ("Eclipse Public License, version 1.0",), "EPL-2.0": ("Eclipse Public License, version 2.0",),
    "EUPL-1.2": ("European Union Public Licence, version 1.2", "EUPL 1.2"), "CDDL-1.0": ("Common Development and Distribution License, version 1.0",),
    "Artistic-2.0": ("Artistic License 2.0",), "BSL-1.0": ("Boost Software License, Version 1.0",), "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",), "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0", "Creative Commons Zero 1.0 License"),
} | {
    f"CC-{short}-{version}": (f"CC {short} {version}", f"Creative Commons {long} {version} {scope} License")
    for version, scope, no_derivatives in (("4.0", "International", "NoDerivatives"), ("3.0", "Unported", "NoDerivs"))
    for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", f"Attribution-{no_derivatives}"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", f"Attribution-NonCommercial-{no_derivatives}"))
}
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD_TEXT = "Redistribution and use in source and binary forms, with or without modification, are permitted"
# Passages of the license texts, and the headers that the licenses ask for.
PASSAGES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies.",),
    "BSD-2-Clause": (BSD_TEXT,),
    "GPL-2.0": (GNU_HEADER.format("General Public License", "2"),), "GPL-3.0": (GNU_HEADER.format("General Public License", "3"),),
    "LGPL-2.1": (GNU_HEADER.format("Lesser General Public License", "2.1"),), "LGPL-3.0": (GNU_HEADER.format("Lesser General Public License", "3"),),
    "AGPL-3.0": (GNU_HEADER.format("Affero General Public License", "3"),),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSL-1.0": ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation covered by this license",),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions:",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
# Wordings by which documents name their license.
NOTICES = {name: (*(f"{verb} under {'' if title.startswith('CC') else 'the '}{title}." for title in titles for verb in ("Licensed", "Released", "This work is licensed")),
                  f"SPDX-License-Identifier: {name}", *PASSAGES.get(name, ()))
           for name, titles in TITLES.items()}
# Licenses that begin alike are told apart by a later clause.
LATER_CLAUSES = (("BSD-4-Clause", r"all\s+advertising\s+materials"), ("BSD-3-Clause", r"neither\s+the\s+names?\b|endorse\s+or\s+promote"))
BSD_START = re.compile(r"redistribution\s+and\s+use\s+in|possibility\s+of\s+such\s+damage", re.I)  # the next text, or the end of this one
# A line, or a part of a long one that ends with a sentence if it can.
LINE = re.compile(r"[^\n]{1,1000}(?![^\n])|[^\n]{200,1000}?[.!?](?=\s)|[^\n]{1,1000}")
# What joins one license to the next, and how the sentence that names both may begin.
JOINED = re.compile(r"[\s,;/|()]*(?:(?:and/or|and|or)\b|[,/|])[\s(]*(?:the\s+)?", re.I)
LEADS = ("Licensed under the ", "SPDX-License-Identifier: ")
OWN_LICENSE = re.compile(r"\b(?:the|this)\s+licen[sc]e\b", re.I)
NAMES = frozenset("apache mit gnu gpl lesser affero cc by sa nc nd bsd clause mozilla mpl creative commons "
                  "isc zero zlib boost eclipse epl european eupl artistic unlicense lgpl agpl documentation cddl attribution "
                  "sharealike noncommercial noderivatives noderivs".split())
WORD = "[a-z]+|[0-9]+"
LEAST_SAVING = 0.3
MOST_MISSING = 0.25


class Matcher:
    """Known notices, each with a compressor that has it as its dictionary."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]]):
        raw = zstandard.DICT_TYPE_RAWCONTENT
        self.known = [(name, text, zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=raw)))
                      for name, texts in templates.items() for text in texts]
        self.plain = zstandard.ZstdCompressor(level=19)
        self.identify = lru_cache(4096)(self._identify)  # notices repeat from document to document

    def _identify(self, block: str) -> tuple[str, float, list[str], int, int, str] | None:
        """The notice that helps most to compress the block, its saving, its words that the block lacks, where it lies, and its text."""
        data = block.lower().encode("utf-8", "replace")
        alone = len(self.plain.compress(data))
        ranked = sorted(((alone - len(c.compress(data))) / min(alone, len(text)), name, text) for name, text, c in self.known)
        places = [(m.start(), m.end()) for m in re.finditer(WORD, block.lower())]
        own = words(block)
        for saving, name, text in reversed(ranked):
            if saving < LEAST_SAVING:
                return None
            wanted = words(text)
            same = SequenceMatcher(None, wanted, own, autojunk=False).get_matching_blocks()
            kept = {i for m in same for i in range(m.a, m.a + m.size)}
            missing = [w for i, w in enumerate(wanted) if i not in kept]
            # Words put in between may name another license, as in "CC BY-NC" for "CC BY".
            runs = [m for m in same if m.size]
            added = [w for a, b in zip(runs, runs[1:]) for w in own[a.b + a.size:b.b]]
            if len(missing) <= MOST_MISSING * len(wanted) and not any(w in NAMES or w.isdigit() for w in missing + added):
                return name, saving, missing, places[runs[0].b][0], places[runs[-1].b + runs[-1].size - 1][1], text
        return None


def words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def candidate_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each run of lines that have a cue or go on with a sentence that has one."""
    start = end = None
    goes_on = False
    for line in LINE.finditer(text):
        cue = re.search(CUES, line[0], re.I)
        if start is not None and (line.start() > end + 1 or not (cue or goes_on)):
            yield start, end
            start = None
        if cue or start is not None:
            start, end = line.start() if start is None else start, line.end()
            goes_on = bool(cue) and not line[0].rstrip().endswith((".", "!", "?"))
    if start is not None:
        yield start, end


def by_clauses(text: str, end: int) -> str:
    """Which license a text goes on with after the sentence that all BSD licenses begin with."""
    stop = BSD_START.search(text, end)
    rest = text[end:stop.start() if stop else len(text)]
    return next((name for name, clause in LATER_CLAUSES if re.search(clause, rest, re.I)), "BSD-2-Clause")


Found = tuple[int, int, int, str, float, list[str], str]  # the notice's block, where its wording ends, name, saving, missing words, template


def located(hit: tuple, start: int, block: tuple[int, int] | None = None) -> Found:
    """A match in the text from ``start`` on, with its places in the whole text."""
    name, saving, missing, first, last, passage = hit
    return *(block or (start + first, start + last)), start + last, name, saving, missing, passage


def line_notices(text: str, start: int, end: int, matcher: Matcher) -> list[Found]:
    """All known notices within one line, by start. What lies left and right of one is searched again."""
    hit = matcher.identify(text[start:end]) if re.search(CUES, text[start:end], re.I) else None
    if not hit:
        return []
    found = [*line_notices(text, start, start + hit[3], matcher), located(hit, start)]
    while joined := JOINED.match(text, found[-1][2], end):
        # The next of several licenses shares the beginning of the sentence.
        at = joined.end()
        hits = ((lead, matcher.identify(lead + text[at:end])) for lead in LEADS)
        shared = next(((lead, hit) for lead, hit in hits if hit and hit[3] < len(lead) < hit[4]), None)
        if not shared:
            break
        lead, hit = shared
        found.append(located(hit, at - len(lead), (at, at - len(lead) + hit[4])))
    return found + line_notices(text, found[-1][2], end, matcher)


def notices(text: str, matcher: Matcher) -> Iterator[tuple[int, int, str, float, str]]:
    """All notices of a text: line by line, then over the lines that are left between those."""

    def together(lines: list[tuple[int, int]]) -> Iterator[Found]:
        if not lines:
            return
        start, end = lines[0][0], lines[-1][1]
        if hit := matcher.identify(text[start:end]):
            first, last = start + hit[3], start + hit[4]
            yield from together([line for line in lines if line[1] <= first])
            own = [line for line in lines if line[1] > first and line[0] < last]
            yield located(hit, start, (own[0][0], own[-1][1]))
            yield from together([line for line in lines if line[0] >= last])
        elif re.search(GRANT, OWN_LICENSE.sub("it", text[start:end]) if named else text[start:end], re.I):
            yield start, end, end, UNKNOWN, 0.0, [], ""

    named = False  # after a known notice, "the License" is the one it names
    for start, end in candidate_blocks(text):
        found, left = [], []
        for line in LINE.finditer(text, start, end):
            hits = line_notices(text, *line.span(), matcher)
            if hits:
                found += together(left)
                found += hits if len(hits) > 1 else [(*line.span(), *hits[0][2:])]
                left, named = [], True
            else:
                left.append(line.span())
        found += together(left)
        named = named or any(hit[3] != UNKNOWN for hit in found)
        for a, b, last, name, saving, missing, passage in found:
            yield a, b, by_clauses(text, last) if passage == BSD_TEXT else name, saving, " ".join(missing)


def find_licenses(documents: DataFrame, templates: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, its block's ``start_char`` and ``end_char``, ``saving``, ``missing_words``.

    ``templates`` has the wordings of each license by its name.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(templates)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                rows += [(doc_id, *notice) for notice in notices(text, matcher)]
            yield pd.DataFrame(rows, columns=["doc_id", "start_char", "end_char", "license", "saving", "missing_words"])

    # Ids travel as text: pandas would turn a column of integers with a NULL into floats.
    return (documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text").where(F.col("text").rlike(f"(?i){CUES}"))
            .mapInPandas(scan, "doc_id string, start_char long, end_char long, license string, saving double, missing_words string")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
