"""Finding licence notices in documents by conditional compression.

A block that repeats a notice compresses to almost nothing once the compressor
knows the notice.  At every licence cue in a text, each notice is laid so that
one of its own cues falls there, wherever lines and sentences begin, and the
block below it is compressed with and without the notice as raw dictionary.
Notices are ranked by the bytes that they save.  The first in that order whose
wording the text confirms, with at most a tenth of the words changed, is
reported with the changes.  Words around a notice and marks without a letter or
digit, such as those of comments, are no changes.

Defined cases: null and empty texts have no notice; a notice found several
times in a document gives a row for each place; repeated rows are scanned like
any others; only ``doc_id`` and ``text`` are read, whatever else the documents
hold.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\S*\w\S*")
CUE = r"(?i)licen[cs]|copyright|permission|redistribut|public domain|creative commons"

AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
         "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
         "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
         "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
BSD_CONDITIONS = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
                  "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission. ")
BSD_END = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
           "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
           "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
           "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
           "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
           "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Notices in the wording that their publishers ask for, or in common short forms.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
           "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "MIT short": "Released under the MIT License.",
    "MIT short 2": "Licensed under the MIT License.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "Apache-2.0 short": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
               "option) any later version.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
               "option) any later version.",
    "GPL-3.0 short": "This work is licensed under the GNU General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
               "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-4.0 short": "Licensed under CC BY-NC 4.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
#: Whole licence texts, from the first words that all copies share.
NOTICES |= {
    "MIT full": f"{NOTICES['MIT']} The above copyright notice and this permission notice shall be included in all copies or substantial "
                f"portions of the Software. {AS_IS}",
    "ISC full": f"{NOTICES['ISC']} " 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
                "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
                "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
                "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
                "THIS SOFTWARE.",
    "BSD-2-Clause full": f"{NOTICES['BSD']} {BSD_CONDITIONS}{BSD_END}",
    "BSD-3-Clause full": f"{NOTICES['BSD']} {BSD_CONDITIONS}{BSD_NAMES}{BSD_END}",
}

FOUND = "doc_id long, at long, notice string, reduction double, n_changes int, changes array<string>"


def plain(word: str) -> str:
    return word.strip(".,;:()\"'").lower()


def compared(notice: list[str], block: list[str]) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Words dropped (``-word``) or added (``+word``) within the notice, and the stretches in common: places in both, length."""
    out, common = [], []
    for kind, a, b, c, d in SequenceMatcher(None, notice, block, autojunk=False).get_opcodes():
        if kind == "equal":
            common.append((a, c, b - a))
        else:
            out += [f"-{w}" for w in notice[a:b]]
            out += [f"+{w}" for w in block[c:d]] if 0 < a and b < len(notice) else []
    return out, common


class Scanner:
    """Finds notices in one text after another."""

    def __init__(self, notices: dict[str, str], most_changed: float):
        self.notices, self.cue = notices, re.compile(CUE)
        self.words = {k: [plain(w) for w in WORD.findall(v)] for k, v in notices.items()}
        self.distinct = {k: set(v) for k, v in self.words.items()}
        self.allowed = {k: int(most_changed * len(v)) for k, v in self.words.items()}
        #: What a notice saves on itself; text with few changes saves more than ``least`` of it.
        self.most_saved, self.least = {k: self.saved(k, v)[0] for k, v in self.words.items()}, 0.4
        self.cues = {k: self.cue_words(v, [w.start() for w in WORD.finditer(v)]) for k, v in notices.items()}

    def cue_words(self, text: str, starts: list[int]) -> list[int]:
        """Numbers of the words in which cues begin."""
        return sorted({bisect(starts, cue.start()) - 1 for cue in self.cue.finditer(text)})

    @cached_property
    def compressors(self) -> tuple:
        import zstandard as z
        known = {k: z.ZstdCompressor(level=3, dict_data=z.ZstdCompressionDict(" ".join(v).encode(), dict_type=z.DICT_TYPE_RAWCONTENT))
                 for k, v in self.words.items()}
        return z.ZstdCompressor(level=3), known

    def saved(self, notice: str, block: list[str]) -> tuple[int, float]:
        """Bytes, and the share of the compressed block, that knowing the notice saves."""
        alone, known = self.compressors
        text = " ".join(block).encode()
        size = len(alone.compress(text))
        less = size - len(known[notice].compress(text))
        return less, less / size

    def ranked(self, words: list[str], here: int, free: int) -> list[tuple]:
        """(bytes saved, share, notice, first word) of each notice laid with a cue ``here``, the most saving first."""
        out = []
        for k, cues in self.cues.items():
            for start in {max(free, here - cue) for cue in cues}:
                less, share = self.saved(k, words[start:start + len(self.words[k])])
                if less >= self.least * self.most_saved[k]:
                    out.append((-less, -share, k, start))
        return sorted(out)

    def laid(self, notice: str, words: list[str], start: int, free: int) -> tuple[int, int, list[str]] | None:
        """First word, end and changes of a notice that begins about ``start``, not before ``free``."""
        own, allowed = self.words[notice], self.allowed[notice]
        for _ in range(2):  # the second time from where the first comparison puts its beginning
            low = max(free, start - allowed)
            block = words[low:max(low, start + len(own) + allowed)]
            if len(self.distinct[notice].difference(block)) > allowed:
                return None
            found, common = compared(own, block)
            if not common:
                return None
            a, c, _ = max(common, key=lambda x: x[2])
            start = low + c - a
        return (low + common[0][1], low + common[-1][1] + common[-1][2], found) if len(found) <= allowed else None

    def __call__(self, text: str) -> Iterator[tuple]:
        """Place, notice, reduction and changes of every notice."""
        spans = [w.span() for w in WORD.finditer(text)]
        words, starts, free = [plain(text[a:b]) for a, b in spans], [a for a, _ in spans], 0
        for here in self.cue_words(text, starts):
            if here < free:
                continue
            for _, share, k, start in self.ranked(words, here, free):
                place = self.laid(k, words, start, free)
                if place and place[0] <= here < place[1]:
                    first, free, found = place
                    yield starts[first], k, -share, found
                    break


def notices_in(docs: DataFrame, notices: dict[str, str] = NOTICES, most_changed: float = 0.1) -> DataFrame:
    """One row for each licence notice: document, place in its text (characters), notice, and how it differs."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(notices, most_changed)
        for batch in batches:
            rows = [(d, at, k, saved, len(found), found) for d, text in zip(batch["doc_id"], batch["text"])
                    for at, k, saved, found in scanner(text)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")]).astype({"doc_id": "Int64"})

    return docs.filter(F.col("text").rlike(CUE)).select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, FOUND)
