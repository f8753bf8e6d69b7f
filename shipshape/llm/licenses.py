"""License notices found by conditional compression, and licenses named in passing.

A passage that a notice helps to compress shares its wording. Passages near a
tell-tale word are compressed with each notice as dictionary; the notices are
tried in the order of the bytes they save, so that the longest matching one
wins, and the first whose wording differs in few enough words is reported with
those differences.

A name such as "MIT" is too short for compression to tell it from others. Names
after words like "licensed under" or "SPDX-License-Identifier:" are read word
by word instead, also where several are joined by "or", "and" and "with".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the BSD licenses have in common.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

#: Common notices by SPDX identifier.
NOTICES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-2.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-2-Clause",
        f"{_BSD_TERMS} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
        "PURPOSE ARE DISCLAIMED.",
    ),
    (
        "BSD-3-Clause",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "BSD-4-Clause",
        f"{_BSD_TERMS} All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE',
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
)

#: Names of licenses without versions by SPDX identifier; "the", "GNU", "license" and "version" may stand between the words.
NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("mit", "expat"),
    "MIT-0": ("mit 0", "mit no attribution"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"),
    "BSD-4-Clause": ("bsd 4 clause", "4 clause bsd", "original bsd"),
    "0BSD": ("0 bsd", "zero clause bsd"),
    "ISC": ("isc",),
    "Unlicense": ("unlicense",),
    "Zlib": ("zlib",),
    "WTFPL": ("wtfpl",),
    "PostgreSQL": ("postgresql",),
    "CC0-1.0": ("cc 0", "cc 0 1", "cc 0 1 universal", "creative commons zero 1", "creative commons 0 1"),
}
#: The same for licenses that need a version: names, then versions.
VERSIONED_NAMES: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "Apache": (("apache", "apache software", "asl"), ("1.0", "1.1", "2.0")),
    "GPL": (("gpl", "general public"), ("1.0", "2.0", "3.0")),
    "LGPL": (("lgpl", "lesser general public", "library general public"), ("2.0", "2.1", "3.0")),
    "AGPL": (("agpl", "affero general public"), ("3.0",)),
    "GFDL": (("gfdl", "free documentation"), ("1.1", "1.2", "1.3")),
    "MPL": (("mpl", "mozilla public"), ("1.0", "1.1", "2.0")),
    "EPL": (("epl", "eclipse public"), ("1.0", "2.0")),
    "EUPL": (("eupl", "european union public"), ("1.0", "1.1", "1.2")),
    "CDDL": (("cddl", "common development and distribution"), ("1.0", "1.1")),
    "BSL": (("bsl", "boost", "boost software"), ("1.0",)),
    "OFL": (("ofl", "sil ofl", "open font", "sil open font"), ("1.0", "1.1")),
    "Artistic": (("artistic",), ("1.0", "2.0")),
} | {
    f"CC-{short}": ((f"cc {short}", f"creative commons {long}", f"creative commons {short}"), ("1.0", "2.0", "2.5", "3.0", "4.0"))
    for short, long in {
        "BY": "attribution",
        "BY-SA": "attribution share alike",
        "BY-ND": "attribution no derivatives",
        "BY-NC": "attribution non commercial",
        "BY-NC-SA": "attribution non commercial share alike",
        "BY-NC-ND": "attribution non commercial no derivatives",
    }.items()
}

_CUE = re.compile(r"licen[sc]|permission|redistribution and use|following conditions|free software|public domain|unencumbered", re.IGNORECASE)
#: Every tell-tale word holds one of these; looking for them first is quicker than a pattern.
_HINTS = ("licen", "permission", "redistribution", "following conditions", "free software", "public domain", "unencumbered")
_SENTENCE_END = re.compile(r"[.!?]\s+|\n")
#: How far before a tell-tale word its notice may begin, in characters.
_REACH = 300
#: A word without the comment marks, quotes and punctuation around it. Numbers of list items are passed over.
_WORD = re.compile(r"[.:;][\s/*#;>-]*\(?[1-9a-d][.)](?=\s)|(?P<word>[^\W_](?:\S*[^\W_])?)")
#: Words that name a license or its version; they tell apart notices that are otherwise worded alike.
_TELLING = re.compile(
    r"v?\d+(\.\d+)*|mit|(apache|bsd|cc0?|by|[al]?gpl|mpl)(-\S+)?|gnu|mozilla|creative|commons|attribution\S*|noncommercial|sharealike|noderivatives"
)
_CLOSING = re.compile(r"[^\w\s]*$")

#: White space, comment marks and quotes, also where a line breaks.
_SPACE = r"[\s,_*#/\"'`-]*"
_FILLER = rf"{_SPACE}(?:(?:(?:the|an?|of|gnu|terms|licen[sc]e|version)(?![^\W\d_])|v\.?(?=\s*\d)){_SPACE})*"
#: What comes before the name of a license.
_LEAD = re.compile(
    r"(?:(?:spdx[\s-])?licen[sc]es?(?:[\s-]identifier)?[\"']?\s*[:=]|(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|offered)"
    rf"[\s*#/]+under){_FILLER}(?P<open>\(*)",
    re.IGNORECASE,
)
#: Part of every such lead, and much quicker to find.
_LEAD_HINT = re.compile(r"[Ll](?i:icen[sc])|(?<=[DEde][\s*#/])[Uu](?i:nder)")
_JOINT = re.compile(rf"(?P<close>\)*)\s*(?:[\s*#/,]\s*(?P<word>or|and)(?=[\s(])|/)\s*(?P<open>\(*){_FILLER}", re.IGNORECASE)
_EXCEPTION = re.compile(r"\s+with\s+(?P<name>[\w.-]*exception[\w.-]*\w)", re.IGNORECASE)


def name_pattern(names: Iterable[str]) -> re.Pattern:
    """Matches any of the names, longest first, with what may follow a name of a license."""

    def spelled(word: str) -> str:
        return rf"{re.escape(word.removesuffix('.0'))}(?:\.0)?(?!\.?\d)" if word[0].isdigit() else re.escape(word)

    longest_first = sorted(names, key=len, reverse=True)
    any_name = "|".join(_FILLER.join(map(spelled, re.split("[ -]", name))) for name in longest_first)
    later = r"(?:[\s,(-]*(?:only|or[\s-]+(?:\(?at your option\)?\s+)?(?:any[\s-]+)?(?:later|newer)(?:\s+version)?)|\+)?"
    return re.compile(rf"(?:{any_name}){later}(?:\s+(?:international|universal|unported|public|licen[sc]e)\b)*(?!-?[^\W_])", re.IGNORECASE)


def name_patterns() -> dict[str, re.Pattern]:
    """How each license may be named."""
    patterns = {license: name_pattern(names) for license, names in NAMES.items()}
    for family, (names, versions) in VERSIONED_NAMES.items():
        for version in versions:
            patterns[f"{family}-{version}"] = name_pattern([f"{n} {version}" for n in names] + [f"{version} {n}" for n in names])
    return patterns


#: Start, end, license, share of bytes saved and changed words.
Found = tuple[int, int, str, float | None, list[str]]


class NoticeScanner:
    """Finds notices in one text at a time."""

    def __init__(self, notices: tuple[tuple[str, str], ...], most_changed: float):
        self.most_changed = most_changed
        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices = []
        for name, text in notices:
            words = [text[a:b].lower() for a, b in word_spans(text)]
            raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            closing = _CLOSING.search(text)[0]
            self.notices.append((name, words, closing, zstandard.ZstdCompressor(level=3, dict_data=raw)))
        first_words = sorted({re.escape(words[0]) for _, words, _, _ in self.notices if words})
        self.opening = re.compile(rf"(?<![^\W_])(?:{'|'.join(first_words)})(?![^\W_])", re.IGNORECASE)
        self.longest = max(len(text) for _, text in notices)
        self.names = name_patterns()

    def find(self, text: str) -> Iterator[Found]:
        """Every notice and named license in order; of those that overlap, the longest."""
        last = None
        for found in sorted([*self.worded(text), *self.named(text)], key=lambda x: (x[0], -x[1])):
            if last and found[0] >= last[1]:
                yield last
                last = None
            if not last or found[1] - found[0] > last[1] - last[0]:
                last = found
        if last:
            yield last

    def worded(self, text: str) -> Iterator[Found]:
        """Passages worded like a notice."""
        lowered, done = text.lower(), 0
        if not any(hint in lowered for hint in _HINTS):
            return
        while cue := _CUE.search(text, done):
            found = None
            reach = max(done, cue.start() - _REACH)
            starts = {m.end() for m in _SENTENCE_END.finditer(text, reach, cue.start())}
            starts |= {m.start() for m in self.opening.finditer(text, reach, cue.start() + self.longest) if m.start() <= cue.start()}
            for start in sorted({reach, *starts}, reverse=True):
                if found := self.best(text, start):
                    break
            if found and found[1] > cue.start():
                yield found
                done = found[1]
            else:
                done = cue.end()

    def named(self, text: str) -> Iterator[Found]:
        """Licenses named after words like "licensed under", joined as an SPDX expression."""
        if not _LEAD_HINT.search(text):
            return
        for lead in _LEAD.finditer(text):
            expression, joint, end = "", lead["open"], lead.end()
            place = end
            while named := max(((m.end(), name) for name, p in self.names.items() if (m := p.match(text, place))), default=None):
                end = named[0]
                expression += joint + named[1]
                if exception := _EXCEPTION.match(text, end):
                    expression, end = f"{expression} WITH {exception['name']}", exception.end()
                if not (between := _JOINT.match(text, end)):
                    break
                joint, place = f"{between['close']} {(between['word'] or 'or').upper()} {between['open']}", between.end()
            if expression:
                unclosed = expression.count("(") - expression.count(")")
                if unclosed > 0 and text.startswith(")" * unclosed, end):
                    expression, end, unclosed = expression + ")" * unclosed, end + unclosed, 0
                if unclosed:
                    expression = expression.replace("(", "").replace(")", "")
                yield lead.start(), end + text.startswith(".", end), expression, None, []

    def best(self, text: str, start: int) -> Found | None:
        """The notice that begins at ``start``, if any."""
        spans = word_spans(text, start, start + 2 * self.longest)
        words = [text[a:b].lower() for a, b in spans]
        blocks = {n: " ".join(words[:n]).encode() for n in {len(notice) for _, notice, _, _ in self.notices}}
        sizes = {n: len(self.plain.compress(block)) for n, block in blocks.items()}
        ranked = []
        for number, (_, notice, _, compressor) in enumerate(self.notices):
            n = len(notice)
            ranked.append((sizes[n] - len(compressor.compress(blocks[n])), n, number))
        for saved, length, number in sorted(ranked, key=lambda x: (-x[0], -x[1], x[2])):
            name, notice, closing, _ = self.notices[number]
            if saved <= 0 or telling(notice) != telling(words[:length]):
                continue
            changes = differences(notice, words[:length])
            if len(changes) <= self.most_changed * length:
                end = spans[min(length, len(spans)) - 1][1]
                return spans[0][0], end + len(closing) * text.startswith(closing, end), name, saved / sizes[length], changes
        return None


def word_spans(text: str, start: int = 0, stop: int | None = None) -> list[tuple[int, int]]:
    """Where the words between two places begin and end."""
    return [m.span() for m in _WORD.finditer(text, start, len(text) if stop is None else stop) if m["word"]]


def telling(words: list[str]) -> list[str]:
    """The words that say which license is meant, such as "affero" before "general public license"."""
    return [w for w, following in zip(words, [*words[1:], ""], strict=True) if following == "general" or _TELLING.fullmatch(w)]


def differences(notice: list[str], words: list[str]) -> list[str]:
    """Words that the text lacks (-) or has beyond the notice (+)."""
    changes = []
    for kind, a, b, c, d in SequenceMatcher(None, notice, words, autojunk=False).get_opcodes():
        if kind != "equal":
            changes += [f"-{w}" for w in notice[a:b]] + [f"+{w}" for w in words[c:d]]
    return changes


def find_licenses(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_changed: float = 0.1,
) -> DataFrame:
    """Every license notice in every text, one row each.

    Returns the id under its own name, ``start`` and ``length`` (characters),
    ``license`` (an SPDX identifier, or an expression such as ``MIT OR
    Apache-2.0``), ``saved`` (share of the compressed size that the notice
    saves; null for a license that is only named) and ``changes`` (words
    lacking, -, or added, +). Lower and upper case, white space, comment marks
    and punctuation around words don't matter; of the words of a notice at most
    ``most_changed`` may differ, so short notices must match exactly, and never
    the license's name or version. Of notices that overlap, the longest is
    reported. "Only" and "or later" don't change the identifier: both are
    ``GPL-3.0``. Null and empty texts have no notice; rows that share an id or
    have none are scanned one by one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices, most_changed)
        for batch in batches:
            rows = [
                (key.as_py(), start, end - start, name, saved, changes)
                for key, text in zip(batch.column(0), batch.column(1), strict=True)
                if text.is_valid
                for start, end, name, saved, changes in scanner.find(text.as_py())
            ]
            if rows:
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()))
                arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "start", "length", "license", "saved", "changes"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, start long, length long, license string, saved double, changes array<string>"
    return texts.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
