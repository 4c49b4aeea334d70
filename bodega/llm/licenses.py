"""Find licence notices by how well known wordings help to compress them.

A candidate block is compressed once alone and once with each template as a
raw zstandard dictionary.  The template that saves the largest share of bytes
is the best guess; it counts only when the exact word differences between
block and template leave the distinctive words of that licence in place.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.tables import read_table

#: The GNU licences: identifier, name, version, and date in the heading of the full text.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
#: Creative Commons licences, as they are named in notices.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
                    "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Other notices, headers and headings: licence, wording, and the words that must be present in this order.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
     "this file except in compliance with the License.", "apache 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "apache 2.0 january 2004"),
    ("MIT", "Released under the MIT License.", "under mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files (the \"Software\"), to deal in the Software without "
     "restriction", "free of charge deal without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
     "mozilla public 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0.", "mozilla public 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met", "redistribution source binary"),
    ("BSD", "Released under the BSD License.", "under bsd"),
    ("CC0-1.0", "To the extent possible under law, this work is dedicated to the public domain, "
     "CC0 1.0.", "cc0 1.0"),
]
for _id, _name, _version, _date in GNU:
    _needed = f"{_name.lower()} {_version}"
    TEMPLATES += [
        (_id, f"This work is licensed under the {_name}, version {_version}.", _needed),
        (_id, f"Licensed under the {_name} v{_version}.", _needed),
        (_id, f"you can redistribute it and/or modify it under the terms of the {_name} as published by the "
              f"Free Software Foundation, either version {_version} of the License", _needed),
        (_id, f"{_name} Version {_version}, {_date}", f"{_needed} {_date.lower()}")]
for _parts, _name in CREATIVE_COMMONS.items():
    _id, _needed = f"CC-{_parts}-4.0", _parts.lower().replace("-", " ")
    TEMPLATES += [
        (_id, f"This work is licensed under CC {_parts} 4.0.", f"cc {_needed} 4.0"),
        (_id, f"Licensed under CC {_parts} 4.0.", f"cc {_needed} 4.0"),
        (_id, f"licensed under a Creative Commons {_name} 4.0 International License",
         f"creative commons {_name.lower().replace('-', ' ')} 4.0")]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}", "spdx " + name.lower().replace("-", " "))
              for name in sorted({t[0] for t in TEMPLATES})]
LEVEL = 19
TRIGGER = r"(?i)licen[sc]e|permission is hereby|redistribution and use|public domain"
#: Where licence terms stand in each wording.
TERMS = {wording: [hit.start() for hit in re.finditer(TRIGGER, wording)] for _, wording, _ in TEMPLATES}
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+\d*")
#: Words that turn one licence's name into another's.
QUALIFIERS = {"nc", "nd", "sa", "lesser", "affero", "noncommercial", "noderivatives", "sharealike"}
RESULT = ("doc_id {id}, license string, start int, n_chars int, saving double, "
          "changed_words int, notice string")


def _words(text: str) -> list[tuple[str, int, int]]:
    """Words in lower case with start and end; "v3" and "3.0" count as "3"."""
    found = []
    for hit in WORD.finditer(text):
        word = hit[0].lower()
        if re.fullmatch(r"v\d+", word):
            word = word[1:]
        if word != "v" and not (word == "0" and text[hit.start() - 1:hit.start()] == "."):
            found.append((re.sub(r"(?<=\d)\.0$", "", word), *hit.span()))
    return found


def compressors(templates=TEMPLATES) -> list[zstandard.ZstdCompressor]:
    """One compressor for each template, holding its text as a raw dictionary."""
    return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(
        text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for _, text, _ in templates]


def align_wording(block: str, template: str, needed: str) -> tuple[int, int, int] | None:
    """Where a notice stands in ``block`` and how many of its words differ: (start, end, changed).

    None unless every distinctive word is among the template words found
    unchanged, no added word is another licence's qualifier, and at most a
    quarter of the template's words are missing.
    """
    ours, places = [w for w, _, _ in _words(template)], _words(block)
    theirs = [w for w, _, _ in places]
    matches = [m for m in SequenceMatcher(None, ours, theirs, autojunk=False).get_matching_blocks() if m.size]
    while len(matches) > 1 and matches[0].size <= matches[1].b - matches[0].b - matches[0].size:
        del matches[0]  # stray words, cut off from the notice by as many foreign ones
    while len(matches) > 1 and matches[-1].size < matches[-1].b - matches[-2].b - matches[-2].size:
        del matches[-1]
    kept = [w for m in matches for w in ours[m.a:m.a + m.size]]
    extra = [w for m, n in zip(matches, matches[1:], strict=False) for w in theirs[m.b + m.size:n.b]]
    missing, at = len(ours) - len(kept), iter(kept)
    whole = all(word in at for word, _, _ in _words(needed))
    if not whole or 4 * missing > len(ours) or (QUALIFIERS - set(ours)) & set(extra):
        return None
    return places[matches[0].b][1], places[matches[-1].b + matches[-1].size - 1][2], missing + len(extra)


def scan_text(text: str, tools: list[zstandard.ZstdCompressor], min_saving: float = 0.25) -> list[tuple]:
    """Licence notices of one whole text: (license, start, length, saving, changed words, notice).

    Around each licence term, every template is laid so that one of its own
    licence terms meets the one in the text; the block that it then covers,
    with some room on both sides, is its candidate.  So a notice is found
    wherever it stands in its sentence or paragraph.
    """
    gaps = [m.span() for m in re.finditer(r"(?<=\s)\s+", text)]  # indents and centred headings
    flat, lost = re.sub(r"(?<=\s)\s+", "", text), [0, *accumulate(b - a for a, b in gaps)]
    cuts = [a - n for (a, _), n in zip(gaps, lost, strict=False)]
    plain, found, covered = zstandard.ZstdCompressor(level=LEVEL), [], 0
    for hit in re.finditer(TRIGGER, flat):
        if hit.start() < covered:
            continue
        ranked, alone = [], {}
        for (name, wording, needed), tool, term in (
                (*pair, term) for pair in zip(TEMPLATES, tools, strict=True) for term in TERMS[pair[0][1]]):
            room = 12 + len(wording) // 8
            low = max(covered, hit.start() - term - room)
            block = flat[low:low + len(wording) + 2 * room]
            raw = block.encode("utf-8", "replace")
            if raw not in alone:
                alone[raw] = len(plain.compress(raw))
            saving = (alone[raw] - len(tool.compress(raw))) / alone[raw]
            if saving >= min_saving:
                ranked.append((saving * len(raw), saving, name, wording, needed, block, low))
        for _, saving, name, wording, needed, block, low in sorted(ranked, reverse=True):
            place = align_wording(block, wording, needed)
            if place is not None:
                covered = low + place[1]
                start, end = (at + lost[bisect_right(cuts, at)] for at in (low + place[0], covered - 1))
                found.append((name, start, end + 1 - start, saving, place[2], text[start:end + 1]))
                break
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each licence notice in the whole text of each row of ``docs``.

    Null and empty texts hold none; repeated rows repeat their notices.
    Texts without a licence term never leave the JVM.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = compressors()
        for batch in batches:
            found = [(i, *hit) for i, text in zip(batch["doc_id"], batch["text"], strict=True)
                     for hit in scan_text(text, tools)]
            yield pd.DataFrame(found, columns=["doc_id", "license", "start", "n_chars", "saving",
                                               "changed_words", "notice"])

    schema = RESULT.format(id=dict(docs.dtypes)["doc_id"])
    return docs.where(F.col("text").rlike(TRIGGER)).select("doc_id", "text").mapInPandas(rows, schema)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(read_table(spark, data_dir, "documents"))
