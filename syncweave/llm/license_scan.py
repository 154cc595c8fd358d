"""Find licence notices in texts by how well known wordings compress them.

The sentence around each word that speaks of licensing is compressed with every
known wording as a raw dictionary, and the wordings are ranked by the bytes that
they save.  They are then laid over the sentence in that order, across its line
breaks, until one is confirmed word by word.  Notices such as CC BY 4.0 and
CC BY-NC 4.0 differ in one word that changes everything, so a licence is named
only if name and version agree.  SPDX tags name their licence themselves.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from syncweave.llm.words import pieces

#: Licence and wording of its usual notice.
WORDINGS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Distributed under the terms of the MIT license."),
    ("MIT", "MIT License"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Licensed under Apache 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((f"{short}GPL-{version}.0", f"GNU {long}General Public License as published by the Free Software Foundation, "
                                  f"either version {version} of the License")
      for short, long, version in (("", "", 2), ("", "", 3), ("L", "Lesser ", 3), ("A", "Affero ", 3))),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("proprietary", "Copyright. All rights reserved."),
)
CUE = re.compile(r"licen[sc]e|hereby granted|redistribution and use|all rights reserved|unencumbered software", re.I)
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)\)?")
WORD = re.compile(r"cc[ -]by(?:-\w+)*|\w+(?:[.-]\w+)*", re.I)
#: Words that name a licence or its version.
NAME = re.compile(r"mit|isc|apache|gnu|lesser|library|affero|bsd|mozilla|cc0|cc[ -]by.*|v?\d[\d.]*(?:-clause)?")
SENTENCE_END = re.compile(r"[.!?][\"')\]]*\s|\n[^\w\n]*\n")
UNKNOWN = "unknown"
MIN_GAIN = 0.2
MAX_DIFFERENCE = 0.25
#: Wordings that save nearly as much as the best are told apart by their differing words.
CLOSE = 0.9
#: Wordings of so few words must stand in the text as they are.
SHORT = 3
#: Words before and after a cue that may belong to its notice; the longest wording has half as many.
REACH = 80
CACHE = 20_000
LEVEL = 19
SCHEMA = "doc_id {kind}, line bigint, license string, gain double, missing array<string>, added array<string>, text string"


@lru_cache(maxsize=1)
def compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    made = lambda **dictionary: zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, **dictionary)
    known = [zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, text in WORDINGS]
    for dictionary in known:
        dictionary.precompute_compress(level=LEVEL)
    return made(), [made(dict_data=dictionary) for dictionary in known]


@lru_cache(maxsize=1)
def known_words() -> list[list[str]]:
    return [WORD.findall(text.lower()) for _, text in WORDINGS]


def covered(known: list[str], found: list[str]) -> tuple[int, int, list[str], list[str]] | None:
    """The range of words that a wording covers, the words missing there and those added; None if too many are missing."""
    held = set(found)
    most = MAX_DIFFERENCE * len(known)
    if sum(w not in held for w in known) > most:
        return None
    same = SequenceMatcher(None, known, found, autojunk=False).get_matching_blocks()[:-1]
    while len(same) > 1 and same[0].size < same[1].b - same[0].b - same[0].size:
        del same[0]  # a common word far from the rest
    while len(same) > 1 and same[-1].size < same[-1].b - same[-2].b - same[-2].size:
        del same[-1]
    kept, used = ({i for m in same for i in range(m[side], m[side] + m.size)} for side in (0, 1))
    if len(known) - len(kept) > most:
        return None
    first, last = min(used), max(used) + 1
    # another name or version at either end stands where the wording has its own
    if any(map(NAME.fullmatch, known[:min(kept)])):
        first = max(0, first - min(kept))
    if any(map(NAME.fullmatch, known[max(kept) + 1:])):
        last = min(len(found), last + len(known) - 1 - max(kept))
    return first, last, [w for i, w in enumerate(known) if i not in kept], [found[i] for i in range(first, last) if i not in used]


@lru_cache(maxsize=CACHE)
def identify(text: str) -> tuple[int, int, str, float, list[str], list[str]] | None:
    """(start, end, licence, share of bytes saved, words missing, words added) of the clearest notice in a text, or None."""
    plain, primed = compressors()
    frame = len(plain.compress(b""))
    size = lambda compressor, part: len(compressor.compress(" ".join(part.split()).encode())) - frame
    saved = [size(plain, text) - size(compressor, text) for compressor in primed]
    places = [m.span() for m in WORD.finditer(text)]
    found, enough, best = [text[a:b].lower() for a, b in places], -math.inf, None
    for i in sorted(range(len(WORDINGS)), key=lambda i: -saved[i]):
        if saved[i] < enough:
            break
        known = known_words()[i]
        if place := covered(known, found):
            first, last, missing, added = place
            start, end = places[first][0], places[last - 1][1]
            gain = 1 - size(primed[i], text[start:end]) / size(plain, text[start:end])
            names = {w for w in known if NAME.fullmatch(w)}
            other = bool(names) and names != {w for w in found[first:last] if NAME.fullmatch(w)}
            if gain < MIN_GAIN or not CUE.search(text, start, end) or added and len(known) <= SHORT:
                continue
            if not other:
                enough = max(enough, CLOSE * saved[i])
            rank = (other, len(missing) + len(added), -gain)
            if best is None or rank < best[0]:
                best = rank, (start, end, UNKNOWN if other else WORDINGS[i][0], gain, missing, added)
    return best[1] if best else None


def within(text: str, low: int, high: int) -> Iterator[tuple[int, int, str, float, list[str], list[str]]]:
    """All notices between two places of a text, in order, as :func:`identify` gives them."""
    if CUE.search(text, low, high) and (match := identify(text[low:high])):
        start, end, *rest = match
        yield from within(text, low, low + start)
        yield low + start, low + end, *rest
        yield from within(text, low + end, high)


def notices(text: str) -> Iterator[tuple[int, str, float | None, list[str], list[str], str]]:
    """(line, licence, gain, words missing, words added, notice) of every notice in a text; a tag has no gain."""
    for tag in SPDX_TAG.finditer(text):
        yield text.count("\n", 0, tag.start()), " ".join(tag[1].split()), None, [], [], tag[0]
    text = SPDX_TAG.sub(lambda tag: " " * len(tag[0]), text)
    done = sentence = end = 0
    words: list[tuple[int, int]] = []
    for cue in CUE.finditer(text):
        if cue.start() < done:
            continue
        while cue.start() >= end:
            sentence, border = end, SENTENCE_END.search(text, end)
            end = border.end() if border else len(text) + 1
            words = []
        words = words or [m.span() for m in WORD.finditer(text, sentence, min(end, len(text)))]
        at = bisect_right(words, (cue.start(), len(text))) - 1
        low, high = max(done, words[max(0, at - REACH)][0]), words[min(len(words) - 1, at + REACH)][1]
        for start, done, *rest in within(text, low, high):
            yield text.count("\n", 0, start), *rest, text[start:done]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per licence notice: document, number of its first line, licence, gain, differing words and the notice.

    The whole text is read.  SPDX tags are taken at their word.  A wording counts if it saves a fifth of the
    notice's compressed size and at most a quarter of its words are missing.  A
    notice with another name or version than the wording is an ``unknown`` licence.
    Null and empty texts give no rows; repeated rows are scanned as often as they
    occur; other columns are ignored.
    """
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            found = []
            for doc, text in zip(piece["doc_id"].to_pylist(), piece["text"].to_pylist()):
                found.extend((doc, *notice) for notice in notices(text or ""))
            if found:
                kinds = [piece.schema.field("doc_id").type, pa.int64(), pa.string(), pa.float64(),
                         pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                                 ["doc_id", "line", "license", "gain", "missing", "added", "text"])

    return chosen.mapInArrow(each, SCHEMA.format(kind=kind))
