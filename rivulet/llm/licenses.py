"""Finds licence texts in documents, also where words were changed.

Every template is fingerprinted in an inverted index: a short one by all its
word groups, a long one by winnowing, which keeps of each few consecutive groups
the one with the smallest hash. A document that has some of a template's
fingerprints is aligned with it in a band around the places they suggest, which
gives the share of the template found and where. Licences have much of their
wording in common, so where two of them match the same words the better fit counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import shingles, text_blocks, word_hashes, word_spans

_OR_LATER = (
    "This {what} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License."
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
# Standard notices of well-known licences, (as "-text") the passages by which
# their full texts are known, and (as "-full") whole texts of the shorter ones.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or "
    "(at your option) any later version.",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MIT-full": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
    "and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "All rights reserved": "All rights reserved.",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
    "in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR "
    "USE, REPRODUCTION, AND DISTRIBUTION",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "BSD-2-Clause-text": _BSD_CONDITIONS + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    "BSD-3-Clause-text": _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may "
    "be used to endorse or promote products derived from this software without specific prior written permission.",
    "BSD-2-Clause-full": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause-full": _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may "
    "be used to endorse or promote products derived from this software without specific prior written permission. "
    + _BSD_DISCLAIMER,
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense-text": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "MPL-2.0-text": "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal "
    "entity that creates, contributes to the creation of, or owns Covered Software.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0-or-later": _OR_LATER.format(what="program", mark=";", name="General Public License", version="2"),
    "LGPL-2.1-or-later": _OR_LATER.format(what="library", mark=";", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0-or-later": _OR_LATER.format(what="library", mark=":", name="Lesser General Public License", version="3"),
    "AGPL-3.0-or-later": _OR_LATER.format(what="program", mark=":", name="Affero General Public License", version="3"),
    "GPL-2.0-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0-text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0-text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "CC0-1.0-text": "Creative Commons Legal Code CC0 1.0 Universal",
    "CC-BY-SA-4.0": _CREATIVE_COMMONS.format("Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _CREATIVE_COMMONS.format("Attribution-NoDerivatives"),
    "CC-BY-NC-4.0-notice": _CREATIVE_COMMONS.format("Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-4.0-short": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0-short": "Licensed under CC BY-SA 4.0.",
}
GROUP = 2  # words in a fingerprint
WINDOW = 3  # neighbouring groups of which one is kept, in long templates
# Words from which a template is long: with a fifth of them changed and as many
# words put in as the band allows, a whole window is still left somewhere.
LONG = 136
BAND = 4  # words that an alignment may shift either way
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), _GAPS)
    return word_hashes(data, starts, ends)


def fingerprints(words: np.ndarray) -> set[tuple[int, int]]:
    """Fingerprints of a word sequence, each with the word it begins at."""
    groups, _ = shingles(words, np.array([0, len(words)]), GROUP)
    window = WINDOW if len(words) >= LONG else 1
    places = {start + int(groups[start : start + window].argmin()) for start in range(len(groups) - window + 1)}
    return {(int(groups[place]), place) for place in places}


def best_fits(matches: list[tuple]) -> list[tuple]:
    """Leave out matches (doc, first word, last word, words matched, fit, ...) that a better one overlaps.

    The better one matches as many words or more, and fits more closely.
    """
    matches, kept = sorted(matches), []
    longest = max((last - first for _, first, last, *_ in matches), default=0)
    for at, (doc, first, last, count, fit, *_) in enumerate(matches):
        near = itertools.chain(
            itertools.takewhile(lambda m: m[0] == doc and m[1] <= last, (matches[i] for i in range(at + 1, len(matches)))),
            itertools.takewhile(lambda m: m[0] == doc and m[1] >= first - longest, (matches[i] for i in range(at - 1, -1, -1))))
        if not any(m[2] >= first and m[3] >= count and m[4] > fit for m in near):
            kept.append(matches[at])
    return kept


def align(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Align a template with a text near the place where its first word would be ``shift``.

    Returns the number of template words found in order, and the first and the
    last matched word of the text.
    """
    width = 2 * BAND + 1
    # For each shift in the band: matched words, minus the first one's place (so
    # that of equal matches the shortest stretch wins), and the last one's place.
    above = [(0, 0, 0)] * (width + 1)
    for at, word in enumerate(template.tolist()):
        row = []
        for column in range(width):
            place = at + shift + column - BAND
            best = max(above[column + 1], row[-1] if row else above[column + 1])
            if 0 <= place < len(words) and int(words[place]) == word:
                found, start, _ = above[column]
                best = max(best, (found + 1, start if found else -place, place))
            row.append(best)
        above = [*row, (0, 0, 0)]
    found, start, end = max(above)
    return found, -start, end


def _scan(templates: Mapping[str, str], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = list(templates), [_words(t) for t in templates.values()]
        prints = [(value, number, place) for number, words in enumerate(texts) for value, place in fingerprints(words)]
        prints.sort()
        values = np.array([p[0] for p in prints], np.uint64)
        sequences = [words.tolist() for words in texts]
        for batch in batches:
            out = []
            for first, last, data, offsets in text_blocks(batch["text"]):
                starts, ends, bounds = word_spans(data, offsets, _GAPS)
                words = word_hashes(data, starts, ends)
                groups = words.copy()
                if len(words) > 1 and GROUP == 2:
                    groups, cuts = shingles(words, np.array([0, len(words)]), GROUP)
                hits = np.flatnonzero(np.isin(groups, values))
                candidates = set()
                for hit, doc in zip(hits.tolist(), (np.searchsorted(bounds, hits, "right") - 1).tolist()):
                    at = int(np.searchsorted(values, groups[hit]))
                    while at < len(values) and values[at] == groups[hit]:
                        _, number, place = prints[at]
                        candidates.add((doc, number, (hit - place) // BAND * BAND + BAND // 2))
                        at += 1
                found = {}
                for doc, number, shift in sorted(candidates):
                    low, high = int(bounds[doc]), int(bounds[doc + 1])
                    template = texts[number]
                    begin = max(low, shift - BAND)
                    own = words[begin : min(high, shift + len(template) + BAND + 1)]
                    present = set(own.tolist())
                    if sum(word in present for word in sequences[number]) < least * len(template):
                        continue  # no alignment can find more
                    count, start, end = align(template, own, shift - begin)
                    if count >= least * len(template):
                        key = (doc, number, begin + start)
                        found[key] = max(found.get(key, (0, 0)), (count, -begin - end))
                matches = [(doc, start, -end, count, count / max(len(texts[number]), 1 - end - start), number)
                           for (doc, number, start), (count, end) in found.items()]
                out += [(first + doc, names[number], count / len(texts[number]), int(starts[start] - offsets[doc]),
                         int(ends[end] - offsets[doc])) for doc, start, end, count, _, number in best_fits(matches)]
            if out:
                row, name, share, start, end = zip(*out)
                yield pa.record_batch([batch["doc_id"].take(pa.array(row)), pa.array(name), pa.array(share),
                                       pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                                      ["doc_id", "license", "coverage", "start", "end"])

    return run


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = NOTICES, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a document has at least ``least`` of a template's words in order.

    Returns doc_id, license, coverage (the share of the template's words), and
    start and end of the matched stretch in bytes of the text. Case and
    punctuation don't matter. Of overlapping places those are left out where
    another template matches as many words and fits more closely. A document has a row for each place, so none if
    nothing matches; null and empty texts match nothing, repeated rows are
    reported each time, and an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_scan(templates, least), "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
