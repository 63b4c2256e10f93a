"""License scans by conditional compression.

A passage that repeats a known wording shrinks when it is compressed with that
wording as a dictionary. So each passage that mentions licensing is compressed
with every wording, and the wordings are tried in order of the bytes they save.
One is confirmed where the passage holds it word by word but for few differences,
none of which may touch a license's name or version. It then explains its stretch
of the passage, and the next wording is tried on the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import table

#: The GNU licenses' own notices differ in the name and the version only.
GNU_LICENSES = (
    ("GPL-3.0-or-later", "program", "General", "3"),
    ("GPL-2.0-or-later", "program", "General", "2"),
    ("AGPL-3.0-or-later", "program", "Affero General", "3"),
    ("LGPL-3.0-or-later", "library", "Lesser General", "3"),
    ("LGPL-2.1-or-later", "library", "Lesser General", "2.1"),
    ("LGPL-2.0-or-later", "library", "Library General", "2"),
)


def _gnu_notice(work: str, name: str, version: str) -> str:
    return f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."


GNU_VERSIONS = (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
#: Names that short notices use, by SPDX identifier.
LICENSE_NAMES = (
    ("MIT", "MIT License"),
    ("MIT", "MIT"),
    ("GPL-1.0-or-later", "GPL"),
    ("LGPL-2.0-or-later", "LGPL"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "New BSD License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("Artistic-2.0", "Artistic License 2.0"),
    *(
        (f"{short}-{version}{suffix}", f"{name} version {version}{more}")
        for short, version in GNU_VERSIONS
        for name in ({"GPL": "GNU", "LGPL": "GNU Lesser", "AGPL": "GNU Affero"}[short] + " General Public License", f"GNU {short}", short)
        for suffix, more in (("", ""), ("-or-later", " or later"), ("-or-later", " or any later version"))
    ),
    *((f"{short}-{version}{suffix}", f"{short}v{version.removesuffix('.0')}{more}") for short, version in GNU_VERSIONS for suffix, more in (("", ""), ("-or-later", "+"), ("-or-later", " or later"))),
    *(
        (f"CC-{short}-{version}", f"{name} {version}{more}")
        for short, long in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version in ("2.0", "2.5", "3.0", "4.0")
        for name, more in ((f"CC {short}", ""), (f"Creative Commons {long}", " License"), (f"Creative Commons {long}", " International License"), (f"Creative Commons {long}", " Unported License"))
    ),
)
#: How short notices begin. Other words that do not name the license may differ.
OPENINGS = ("Licensed under the", "Licensed under the terms of the", "License:")

#: Wordings of license notices and texts, by SPDX identifier.
WORDINGS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((license, _gnu_notice(*form)) for license, *form in GNU_LICENSES),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may not be removed or altered from any source distribution."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    *((license, f"{opening} {name}") for license, name in LICENSE_NAMES for opening in OPENINGS),
    *((license, f"SPDX-License-Identifier: {license}") for license in dict.fromkeys([*(license for license, _ in LICENSE_NAMES), "0BSD", "CC0-1.0", "Unlicense"])),
    *((f"{short}-{version}{now}", f"SPDX-License-Identifier: {short}-{version}{written}") for short, version in GNU_VERSIONS for now, written in (("-only", "-only"), ("-or-later", "+"))),
)

#: Names and identifiers, which count as titles if they end in "License", and after another license: "MIT or GPL".
TITLES = tuple(dict.fromkeys([*LICENSE_NAMES, *((license, license) for license, _ in LICENSE_NAMES)]))
JOINING = frozenset(("and", "or", "and/or", "plus"))

#: Every wording but some titles has at least one of these, whatever stands between the words.
CUE = r"licen[cs]|copyright|redistribut|permission\W+(?:is|to\W+use)|public\W+domain"
WORD = re.compile(r"\w+(?:[.'-]\w+)*\+?")
#: Words that tell licenses apart, also as parts of words with hyphens.
NAMES = frozenset("affero agpl apache artistic attribution boost bsd cc0 clause eclipse eupl general gnu gpl isc later lesser lgpl mit mozilla mpl nc nd noncommercial noderivatives noderivs sa sharealike unlicense zlib".split())
#: Level of compression.
LEVEL = 3
#: Costs more edits than any wording allows.
FORBIDDEN = 10_000
def words_in(tokens: Iterable[re.Match]) -> list[str]:
    return [m[0].lower() for m in tokens]


def words_of(text: str) -> list[str]:
    return words_in(WORD.finditer(text))


#: Words around a cue that belong to its passage: as many as the longest wording has.
REACH = max(len(words_of(text)) for _, text in WORDINGS)


def reached_back(text: str, at: int) -> int:
    """Where the last ``REACH`` words before ``at`` start."""
    size = 8 * REACH
    while True:
        start = max(0, at - size)
        found = [m.start() for m in WORD.finditer(text, start, at)]
        # The first word may be cut.
        if start == 0 or len(found) > REACH:
            return found[-REACH] if len(found) >= REACH else 0
        size *= 2


def reached_on(text: str, at: int) -> int:
    """Where the first ``REACH`` words after ``at`` end."""
    return max((m.end() for m in islice(WORD.finditer(text, at), REACH)), default=at)


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each passage: the cues and the words within reach of them."""
    start = last = None
    for cue in re.finditer(CUE, text, re.IGNORECASE):
        # There are fewer words than characters between two cues.
        if last is None or cue.start() - last > REACH:
            back = reached_back(text, cue.start())
            if last is None:
                start = back
            elif back > (end := reached_on(text, last)):
                yield start, end
                start = back
        last = cue.end()
    if last is not None:
        yield start, reached_on(text, last)


def in_one_form(words: list[str]) -> list[str]:
    """``words`` with one spelling for "license", and 3 for v3 and 3.0."""
    return ["license" if word == "licence" else re.sub(r"^v?(\d+)(?:\.0)?$", r"\1", word) for word in words]


def naming(words: list[str]) -> np.ndarray:
    """Which of ``words`` name a license or its version, some of them only beside others."""

    def names(before: str, word: str, after: str) -> bool:
        if re.fullmatch(r"v?\d+(\.\d+)*", word):
            return "." in word or before in NAMES or before in ("version", "v", "license", "licence")
        if (word, after) in (("library", "general"), ("new", "bsd"), ("simplified", "bsd")) or (before, word) == ("cc", "by"):
            return True
        return not NAMES.isdisjoint(re.sub(r"v\d[\d.]*\+?$", "", word).split("-"))

    return np.array([names(*x) for x in zip(["", *words], words, [*words[1:], ""])], bool)


def edits_to(wording: np.ndarray, words: np.ndarray, out: np.ndarray, put: np.ndarray) -> np.ndarray:
    """For each end in ``words``, the least cost of word edits that turn a stretch ending there into ``wording``.

    ``out`` and ``put`` are what it costs that a word of ``wording`` is missing and that one of ``words`` is added.
    """
    steps = np.concatenate([[0], np.cumsum(put)])
    row = np.zeros(len(words) + 1, np.int64)
    for word, cost in zip(wording, out):
        new = np.minimum(row + cost, np.concatenate([row[:1] + cost, row[:-1] + (words != word) * np.maximum(cost, put)]))
        row = np.minimum.accumulate(new - steps) + steps
    return row


def stretches(wording: np.ndarray, words: np.ndarray, out: np.ndarray, put: np.ndarray, most: int) -> Iterator[tuple[int, int, int]]:
    """(edits, start, end) of each stretch of ``words`` that is nearer to ``wording`` than its neighbours and at most ``most`` edits away."""
    ends = edits_to(wording, words, out, put)
    around = np.concatenate([[most + 1], ends, [most + 1]])
    for end in np.nonzero((ends <= most) & (ends < around[:-2]) & (ends <= around[2:]))[0].tolist():
        before = slice(max(0, end - len(wording) - most), end)
        starts = edits_to(wording[::-1], words[before][::-1], out[::-1], put[before][::-1])
        yield int(ends[end]), end - int(starts.argmin()), end


def differences(wording: list[str], words: list[str]) -> str:
    """Words left out (-) and put in (+), in order."""
    found = []
    for kind, a, b, c, d in SequenceMatcher(None, wording, words, autojunk=False).get_opcodes():
        if kind != "equal":
            found += [f"-{w}" for w in wording[a:b]] + [f"+{w}" for w in words[c:d]]
    return " ".join(found)


class Wording:
    """A wording of a license, ready to be compared; a ``title`` is only a name."""

    def __init__(self, license: str, text: str, title: bool = False) -> None:
        words = words_of(text)
        self.license, self.words, self.title = license, in_one_form(words), title
        self.different, names = set(self.words), naming(words)
        self.named = bool(names.any())
        self.out = np.where(names, FORBIDDEN, 1)
        # In short notices only the name and the word "license" must agree, and most of the others.
        short = self.named and len(words) < 20
        self.most_edits = 0 if title else (len(words) + 1) // 5 if short else len(words) // 20
        if short:
            self.out[[word == "license" for word in self.words]] = FORBIDDEN
        plain = " ".join(words).encode()
        self.dictionary = zstandard.ZstdCompressionDict(plain, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.dictionary.precompute_compress(level=LEVEL)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=self.dictionary)

    def possible(self, numbers: dict[str, int]) -> bool:
        """Whether so few words are missing that a passage with these words may hold the wording."""
        return len(self.different - numbers.keys()) <= self.most_edits

    def found(self, numbers: dict[str, int], words: np.ndarray, names: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Stretches with this wording. Where it names a license, they name the same one; texts without a name may hold any."""
        put = np.where(names & self.named, FORBIDDEN, 1)
        return stretches(np.array([numbers.get(word, -1) for word in self.words], np.int64), words, self.out, put, self.most_edits)


class Scanner:
    """All wordings, made ready once for each task."""

    def __init__(self, wordings=WORDINGS, titles=TITLES) -> None:
        self.wordings = [Wording(*wording) for wording in wordings] + [Wording(*title, title=True) for title in titles]
        self.alone = zstandard.ZstdCompressor(level=LEVEL)

    def ranked(self, passage: bytes) -> list[tuple[int, Wording]]:
        """All wordings with the bytes that each saves as a dictionary, the most first; of equal ones the longest."""
        alone = len(self.alone.compress(passage))
        saved = [(alone - len(wording.compressor.compress(passage)), wording) for wording in self.wordings]
        return sorted(saved, key=lambda x: (-x[0], -len(x[1].words)))

    def search(self, tokens: list[re.Match]) -> list[dict]:
        """Licenses among ``tokens``, in order. Each wording is confirmed on what those before it have left unexplained."""
        plain = words_in(tokens)
        words, names = in_one_form(plain), naming(plain)
        numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
        coded = np.array([numbers[word] for word in words], np.int64)
        free, chosen, joined = np.ones(len(words), bool), {}, {}

        def take(start: int, end: int, edits: int, wording: Wording, saved: int) -> None:
            free[start:end] = False
            chosen[start] = (end, edits, wording, saved)

        for saved, wording in self.ranked(" ".join(plain).encode()):
            # A passage that lacks too many of the words cannot hold the wording, whatever it saves.
            for edits, start, end in sorted(wording.found(numbers, coded, names)) if wording.possible(numbers) else ():
                # "GPL" alone means any version, so none may follow.
                if not free[start:end].all() or (wording.words[-1] in ("gpl", "lgpl") and re.match(r"v?\d|version$", " ".join(words[end : end + 1]))):
                    continue
                if wording.title and "license" not in wording.words:
                    joined.setdefault(start, (start, end, edits, wording, saved))
                else:
                    take(start, end, edits, wording, saved)
        # Names count where they go on after a license: "MIT or GPL", "MIT/GPL".
        for end, *_ in sorted(chosen.values(), key=lambda x: x[0]):
            while (after := joined.get(end + (end < len(words) and words[end] in JOINING))) and free[after[0] : after[1]].all():
                take(*after)
                end = after[1]
        return [
            {"license": wording.license, "start": tokens[start].start(), "end": tokens[end - 1].end(), "saved_bytes": saved, "n_edits": edits, "differences": differences(wording.words, words[start:end])}
            for start, (end, edits, wording, saved) in sorted(chosen.items())
        ]

    def scan(self, text: str) -> list[dict]:
        return [found for start, end in passages(text) for found in self.search(list(WORD.finditer(text, start, end)))]


def licenses(text: Column) -> Column:
    """Licenses in each whole text, in order: identifier, span in characters, bytes saved and wording differences; none in a null text."""
    kind = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved_bytes", pa.int64()), ("n_edits", pa.int64()), ("differences", pa.string())])

    @F.arrow_udf("array<struct<license:string,start:long,end:long,saved_bytes:long,n_edits:long,differences:string>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner()
        for texts in batches:
            likely = pc.match_substring_regex(texts, CUE, ignore_case=True).to_pylist()
            yield pa.array([scanner.scan(text.as_py()) if cue else [] for text, cue in zip(texts, likely)], pa.list_(kind))

    return scan.asNondeterministic()(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license found in the documents, one row each."""
    found = table(spark, folder, "documents").select("doc_id", F.explode(licenses(F.col("text"))).alias("found"))
    return found.select("doc_id", "found.*")
