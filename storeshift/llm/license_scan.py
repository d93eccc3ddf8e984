"""Finding license notices with an exact set-similarity join against templates.

Each label has several wordings, from full notices to the bare name of the license, and each
wording is a template. A text block matches it when it holds nearly all of its distinct words, or
all of them if the wording names a version. A block has as many words as the template, and every block of every text counts.
The words of short wordings are common ones, so they must also stand in the template's order.
The words of each template are ordered by their frequency in the whole corpus. A block
that reaches the threshold must hold one of the first, rarest words (the prefix), so
only blocks around such a word are compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshift.llm.text import count_words

#: Usual wordings of notices and titles, one a line, by the label they get.
TEMPLATES = {
    "agpl-3.0": """GNU Affero General Public License
        AGPLv3
        AGPL v3
        AGPL 3.0""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0
        Apache License, Version 2.0
        Apache License 2.0
        Apache License v2.0
        Apache License v2
        Apache Software License 2.0
        Apache Software License, Version 2.0
        Apache 2.0
        Apache-2
        SPDX-License-Identifier: Apache-2.0""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided \
that the following conditions are met
        BSD License
        License: BSD
        BSD-style license
        BSD licensed
        BSD 2-Clause
        BSD 3-Clause
        BSD two-clause
        BSD three-clause
        New BSD License
        Modified BSD License
        Simplified BSD License""",
    "cc-by-nc-4.0": """Licensed under CC BY-NC 4.0
        CC BY-NC 4.0
        Creative Commons Attribution-NonCommercial 4.0
        creativecommons.org/licenses/by-nc/4.0""",
    "gpl-3.0": """licensed under the GNU General Public License, version 3
        GNU General Public License, version 3
        GNU General Public License v3
        GNU General Public License v3.0
        GNU General Public License 3.0
        GNU GPL version 3
        version 3 of the GNU General Public License
        GNU General Public License as published by the Free Software Foundation, either version 3
        GNU General Public License as published by the Free Software Foundation, version 3
        GPLv3
        GPL v3
        GPL version 3
        GPL 3.0""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is \
hereby granted
        ISC License
        License: ISC
        ISC licensed
        SPDX-License-Identifier: ISC""",
    "lgpl": """GNU Lesser General Public License
        GNU Library General Public License
        GNU LGPL
        LGPLv2
        LGPLv2.1
        LGPLv3
        LGPL v3
        LGPL 2.1
        LGPL 3.0
        LGPL version 2.1
        LGPL version 3
        under the LGPL""",
    "mit": """Released under the MIT License
        MIT License
        License: MIT
        MIT licensed
        under the MIT
        SPDX-License-Identifier: MIT""",
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and \
associated documentation files""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0
        Mozilla Public License, v. 2.0
        Mozilla Public License v2.0
        Mozilla Public License 2.0
        Mozilla Public License, Version 2.0
        MPL 2.0""",
    "unlicense": """This is free and unencumbered software released into the public domain
        released under the Unlicense
        unlicense.org""",
}

#: Phrases that are reported wherever their words stand together, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9

#: Wordings of up to so many words must be held in their order.
ORDERED_WORDS = 4

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_RESULT = """n_words long, phrases array<struct<label: string, word: long>>,
             blocks array<struct<label: string, word: long, words: long, containment: double>>"""


def split_words(text: bytes | None) -> list[bytes]:
    return _WORD.findall((text or b"").lower())


@dataclass(frozen=True)
class Template:
    label: str
    words: frozenset[bytes]
    sequence: list[bytes]
    needed: int
    prefix: frozenset[bytes]


def order_templates(texts: dict[str, str], counts: dict[bytes, int], containment: float) -> list[Template]:
    """A template with its prefix for each line of ``texts``; ``counts`` has the corpus frequency of their words."""
    out = []
    for label, text in ((label, line) for label, lines in texts.items() for line in lines.splitlines()):
        words = split_words(text.encode())
        distinct = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        # Other versions of a license differ in one number, so a wording with a number must be held whole.
        share = 1 if any(map(bytes.isdigit, distinct)) else containment
        needed = math.ceil(share * len(distinct) - 1e-9)
        out.append(Template(label, frozenset(distinct), words, needed,
                            frozenset(distinct[:len(distinct) - needed + 1])))
    return out


def matching_blocks(words: list[bytes], template: Template) -> list[tuple[int, float]]:
    """First word and containment of the best of each run of overlapping blocks that match."""
    size, found, last = len(template.sequence), [], -1
    ordered = size <= ORDERED_WORDS
    if len(words) < template.needed:
        return []
    ends = max(0, len(words) - size)
    for i, word in enumerate(words):
        if word not in template.prefix:
            continue
        for start in range(max(last + 1, i - size + 1, 0), min(i, ends) + 1):
            held = len(template.words.intersection(words[start:start + size]))
            if held >= template.needed and not (ordered and words[start:start + size] != template.sequence):
                share = held / len(template.words)
                if found and start < found[-1][0] + size:
                    if share > found[-1][1]:
                        found[-1] = (start, share)
                else:
                    found.append((start, share))
        last = max(last, min(i, ends))
    return found


def best_blocks(words: list[bytes], templates: list[Template]) -> list[dict]:
    """The blocks that match templates; of blocks with one label that overlap, the best, then the longest."""
    found = sorted((t.label, at, len(t.sequence), share) for t in templates for at, share in matching_blocks(words, t))
    out = []
    for label, at, length, share in found:
        block = {"label": label, "word": at, "words": length, "containment": share}
        if out and out[-1]["label"] == label and at < out[-1]["word"] + out[-1]["words"]:
            if (share, length) > (out[-1]["containment"], out[-1]["words"]):
                out[-1] = block
        else:
            out.append(block)
    return out


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[tuple[str, int]]:
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        at, seen, word = joined.find(phrase), 0, 0
        while at >= 0:
            word += joined.count(b" ", seen, at)
            found.append((label, word))
            seen, at = at, joined.find(phrase, at + 1)
    return found


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, phrases, blocks`` for every document.

    ``phrases`` lists label and first word of each place where a phrase stands, ``blocks``
    label, first word, length and containment of the text blocks that match a template;
    of blocks with one label that overlap, the best is listed. Words count from 0. Null and empty texts have no
    words. Repeated rows are scanned each on its own; an empty table gives an empty result.
    """
    vocabulary = sorted({w.decode() for t in templates.values() for w in split_words(t.encode())})
    counts = {r["word"].encode(): r["n"] for r in count_words(docs, vocabulary, text_col).collect()}
    ordered = order_templates(templates, counts, containment)
    spaced = {b" " + b" ".join(split_words(p.encode())) + b" ": label for p, label in phrases.items()}
    prefixes = frozenset().union(*[t.prefix for t in ordered])

    @F.pandas_udf(_RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes, places, blocks = [], [], []
            for text in texts:
                words = split_words(text)
                held = prefixes.intersection(words)
                sizes.append(len(words))
                places.append([{"label": label, "word": at} for label, at in phrase_places(words, spaced)])
                blocks.append(best_blocks(words, [t for t in ordered if not held.isdisjoint(t.prefix)]))
            yield pd.DataFrame({"n_words": sizes, "phrases": places, "blocks": blocks})

    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col).cast("binary")).alias("found")).select(
        "doc_id", "found.*")
