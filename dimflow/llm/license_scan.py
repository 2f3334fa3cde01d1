"""Licence notices in documents, found by how well a template helps to compress a block.

Every notice names its licence: the template says in which words.  Wherever
these words stand in a text, across line breaks and comment signs too, the
words around them form a block as long as the template.  The block is
compressed alone and with every template as a zstandard dictionary, and the
templates that save enough are ranked.  They are then aligned with the block
word by word, and the notice counts if hardly any wording differs.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
    "either version {version} of the License, or (at your option) any later version."
)
_BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_CONDITIONS = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"
    " and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
    " without specific prior written permission."
)

#: Wording of notices: SPDX identifier where there is one, the words that must stand unchanged, and the whole text.
TEMPLATES = (
    ("Apache-2.0", "Apache License Version 2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Apache License Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    ("MIT", "MIT License", "Released under the MIT License."),
    ("MIT", "MIT License", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ),
    (
        "MIT",
        "Permission is hereby granted free of charge",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use copy modify and or distribute this software",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("GPL-2.0", "General Public License version 2", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "General Public License version 3", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "either version 3 of the License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License, or any later version.",
    ),
    ("GPL-2.0", "either version 2 of the License", _GNU_HEADER.format(name="General Public License", version="2")),
    ("GPL-3.0", "either version 3 of the License", _GNU_HEADER.format(name="General Public License", version="3")),
    ("LGPL-3.0", "either version 3 of the License", _GNU_HEADER.format(name="Lesser General Public License", version="3")),
    ("AGPL-3.0", "either version 3 of the License", _GNU_HEADER.format(name="Affero General Public License", version="3")),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms", _BSD_GRANT),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms", _BSD_GRANT + _BSD_CONDITIONS),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms", _BSD_GRANT + _BSD_CONDITIONS + _BSD_NAMES),
    ("MPL-2.0", "Mozilla Public License v 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "CC BY 4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved", "All rights reserved."),
)
#: Share of the template's compressed size that it must save, and of its words that may differ.
LEAST_SAVING, MOST_DIFFERENT = 0.3, 0.2

_WORD = re.compile(r"\w+")


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def naming_pattern(phrase: str) -> str:
    """A regular expression for the phrase's words, whatever signs and line breaks stand between them."""
    return r"\W+".join(_words(phrase))


class Notice(NamedTuple):
    """A notice in a text: the place of its first and behind its last character, and ``-`` missing and ``+`` added words."""

    start: int
    end: int
    license: str
    saving: float
    differences: list[str]


def align(own: list[str], words: list[str]) -> tuple[int, int, list[str]]:
    """First and behind last of the ``words`` that differ least from ``own``, and the words that differ."""
    rows = [[0] * (len(words) + 1)]
    for i, word in enumerate(own):
        above, row = rows[-1], [i + 1]
        for j, other in enumerate(words):
            row.append(min(above[j] + (word != other), above[j + 1] + 1, row[j] + 1))
        rows.append(row)
    i, j = len(own), min(range(len(words) + 1), key=rows[-1].__getitem__)
    end, notes = j, []
    while i:
        if j and rows[i][j] == rows[i - 1][j - 1] + (own[i - 1] != words[j - 1]):
            i, j = i - 1, j - 1
            if own[i] != words[j]:
                notes += [f"+{words[j]}", f"-{own[i]}"]
        elif rows[i][j] == rows[i - 1][j] + 1:
            i -= 1
            notes.append(f"-{own[i]}")
        else:
            j -= 1
            notes.append(f"+{words[j]}")
    return j, end, notes[::-1]


class TemplateMatcher:
    """Compressors primed with each template, and the searches for the words that name a licence."""

    def __init__(self):
        self._own = [_words(text) for _, _, text in TEMPLATES]
        self._counts = [Counter(own) for own in self._own]
        self._names = [f" {' '.join(_words(phrase))} " for _, phrase, _ in TEMPLATES]
        self._alone = zstandard.ZstdCompressor(level=3)
        data = [" ".join(own).encode() for own in self._own]
        self._primed = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for d in data]
        self._sizes = [len(self._alone.compress(d)) for d in data]
        self._searches = []
        for phrase in dict.fromkeys(phrase for _, phrase, _ in TEMPLATES):
            # Words of the longest template before and from the phrase on, with room for added words.
            before = after = 0
            for k, (_, named, _) in enumerate(TEMPLATES):
                if named == phrase:
                    at = f" {' '.join(self._own[k])} ".index(self._names[k])
                    ahead, room = len(" ".join(self._own[k])[:at].split()), int(MOST_DIFFERENT * len(self._own[k]))
                    before, after = max(before, ahead + room), max(after, len(self._own[k]) - ahead + room)
            self._searches.append((re.compile(rf"\b{naming_pattern(phrase)}\b", re.I), before, after))

    def _rank(self, words: list[str]) -> list[tuple[float, int]]:
        """Saving and number of every template that saves enough, best first."""
        data = " ".join(words).encode("utf-8", "replace")
        alone = len(self._alone.compress(data))
        savings = [((alone - len(primed.compress(data))) / size, k) for k, (primed, size) in enumerate(zip(self._primed, self._sizes))]
        return sorted((s for s in savings if s[0] >= LEAST_SAVING), key=lambda s: (-s[0], s[1]))

    def notices(self, text: str) -> list[Notice]:
        """All notices in page order; of those that overlap, the one that explains most words."""
        hits = [(match.start(), before, after) for search, before, after in self._searches for match in search.finditer(text)]
        if not hits:
            return []
        starts = array("q", (match.start() for match in _WORD.finditer(text)))

        def words_between(first: int, last: int) -> str:
            return text[starts[first] : starts[last] if last < len(starts) else len(text)]

        found = {}
        for place, before, after in hits:
            at = bisect_left(starts, place)
            first = max(0, at - before)
            words = _words(words_between(first, min(len(starts), at + after)))
            counts = Counter(words)
            for saving, k in self._rank(words):
                own, most = self._own[k], int(MOST_DIFFERENT * len(self._own[k]))
                if (self._counts[k] - counts).total() > most:
                    continue
                a, b, notes = align(own, words)
                different = max(sum(note[0] == sign for note in notes) for sign in "+-")
                if different <= most and self._names[k] in f" {' '.join(words[a:b])} ":
                    found[first + a, first + b, k] = (different - len(own), k, first + a, first + b, saving, notes)
        taken: set[int] = set()
        chosen = []
        for _, k, a, b, saving, notes in sorted(found.values()):
            if taken.isdisjoint(range(a, b)):
                taken.update(range(a, b))
                end = _WORD.match(text, starts[b - 1]).end()
                chosen.append(Notice(starts[a], end, TEMPLATES[k][0], saving, notes))
        return sorted(chosen)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every notice: document id, ``line`` where it begins (from 0), ``license``, ``saving``, ``differences`` and its text as ``notice``.

    Texts are searched as a whole; a notice may run over several lines, and a
    line may hold several.  Null and empty texts hold none; repeated notices
    and repeated rows are each reported.
    """
    content = F.col(f"`{text}`")
    naming = "|".join(dict.fromkeys(naming_pattern(phrase) for _, phrase, _ in TEMPLATES))
    rows = docs.where(content.rlike(f"(?i){naming}")).select(F.col(f"`{id_column}`").alias("id"), content.alias("text"))
    schema = T.StructType(
        [
            rows.schema["id"],
            T.StructField("line", T.IntegerType()),
            T.StructField("license", T.StringType()),
            T.StructField("saving", T.DoubleType()),
            T.StructField("differences", T.ArrayType(T.StringType())),
            T.StructField("notice", T.StringType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TemplateMatcher()
        for batch in batches:
            owners, found = [], []
            for k, content in enumerate(batch.column("text").to_pylist()):
                line = at = 0
                for notice in matcher.notices(content):
                    line, at = line + content.count("\n", at, notice.start), notice.start
                    owners.append(k)
                    found.append((line, notice.license, notice.saving, notice.differences, content[notice.start : notice.end]))
            columns = list(zip(*found)) or [()] * 5
            types = [pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owners, pa.int64())), *map(pa.array, columns, types)], names=schema.names)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
