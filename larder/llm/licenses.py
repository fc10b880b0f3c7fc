"""Licences of files: notices matched to templates by TF-IDF cosine, and licence files that hold for their folders."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.staging import staged

LEAST_COSINE = 0.7

# Usual notices of each licence, by SPDX name; the longer ones open its full text or stand in file headers.
TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "Licensed under the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License Version 2.1, February 1999",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "BSD-3-Clause": ["Released under the 3-Clause BSD License"],
    "BSD-2-Clause": [
        "Released under the 2-Clause BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "0BSD": [
        "Released under the Zero-Clause BSD License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "Unlicense": [
        "Released into the public domain under the Unlicense",
        "This is free and unencumbered software released into the public domain",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0"],
    "LicenseRef-Reserved": ["All rights reserved"],
}

# What stands above the full text of a licence. Such texts name other licences too, so their title alone counts.
TITLES: dict[str, list[str]] = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal"],
    "Python-2.0": ["A. History of the software Python was created in the early 1990s by Guido van Rossum at Stichting"],
}
TITLE_LINES = 3
TITLE_COSINE = 0.9

RESERVED = "LicenseRef-Reserved"
UNKNOWN = "LicenseRef-Unknown"

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([.\-_].*)?$"
# Those that state a licence whatever they say: neither code such as license.py nor a NOTICE, which may hold credits only.
LICENSE_TEXT = (
    r"^((?i:licen[cs]e|copying|unlicense)([\-_][^.]*|([.\-_].*)?\.(?i:txt|text|md|markdown|rst|adoc|html?|rtf|pdf))?"
    r"|(LICEN[CS]E|COPYING|UNLICENSE)[.\-_].*)$"
)

_EVERYDAY = set("a all and any are as at by do either except file for free from in is it may not of or person that the this to under use with work you".split())
_TERMS = re.compile(r"[^\W_]+")
_SENTENCES = re.compile(r"(?<=[.;!?])\s+|\n")
_WRAPPED = re.compile(r"(?<=[.;:!?])\s+")  # sentences that go on over line ends
# Licences that open alike: how both open, what only the longer one goes on to say, and its name, by the name of the shorter one.
_LONGER = {
    "BSD-2-Clause": (re.compile(r"redistribution[\W_]+and[\W_]+use[\W_]+in"), re.compile(r"endorse[\W_]+or[\W_]+promote"), "BSD-3-Clause"),
    "0BSD": (re.compile(r"permission[\W_]+to[\W_]+use"), re.compile(r"provided[\W_]+that[\W_]+the[\W_]+above"), "ISC"),
}
_KINDS = {"affero", "lesser", "library", "noncommercial"}  # a notice with one of these is of no licence without it
_PARAGRAPHS = re.compile(r"\n\s*\n")


class Matcher:
    """Names the licences whose notices a text holds.

    Sentences, lines, paragraphs and the whole text are compared as sparse TF-IDF
    vectors with every template. Terms that few licences use weigh most; terms
    that no template has weigh as much as the rarest. A template that names a
    version matches only text with its numbers. Where two licences open with the
    same words, what follows up to the next such opening decides. A text that
    opens with one of ``titles`` has that licence alone.
    """

    def __init__(self, templates: dict[str, list[str]], least: float, titles: dict[str, list[str]] | None = None):
        self.least = least
        self._titles = Matcher(titles, TITLE_COSINE) if titles else None
        counted = [
            (name, Counter(_TERMS.findall(t.lower())), name in _LONGER and bool(_LONGER[name][0].search(t.lower())))
            for name, texts in templates.items()
            for t in texts
        ]
        seen = Counter(term for _, c, _ in counted for term in c)
        self._other = 1 + math.log(1 + len(counted))
        self._idf = {term: 1 + math.log((1 + len(counted)) / n) for term, n in seen.items()}
        self._templates, needed = [], set()
        for name, counts, opens in counted:
            weights = {term: n * self._idf[term] for term, n in counts.items()}
            norm = math.sqrt(sum(w * w for w in weights.values()))
            weights = {term: w / norm for term, w in weights.items()}
            self._templates.append((weights, {t for t in weights if t.isdigit()}, weights.keys() & _KINDS, name, opens))
            # Everyday and short words can't reach the cosine alone: a match needs one of the other terms.
            reached = 0.0
            for term in sorted(weights, key=lambda t: (t not in _EVERYDAY, len(t), t)):
                reached += weights[term] ** 2
                if reached >= least**2:
                    needed.add(term)
        self._needed = re.compile(rf"(?<![^\W_])(?:{'|'.join(sorted(needed, key=len, reverse=True))})(?![^\W_])").search

    def _match(self, text: str) -> tuple[float, str, bool] | None:
        """Cosine and licence of the best template, and whether that is an opening which a longer licence shares."""
        if not self._needed(text):
            return None
        counts = Counter(_TERMS.findall(text))
        if len(counts) < 2:  # a word such as "mit" is no notice by itself
            return None
        weights = {term: n * self._idf.get(term, self._other) for term, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        kinds = counts.keys() & _KINDS
        best = max(
            (
                (sum(w * weights.get(term, 0) for term, w in t.items()) / norm, name, opens)
                for t, version, kind, name, opens in self._templates
                if kind == kinds and version <= counts.keys()
            ),
            default=None,
        )
        return best if best and best[0] >= self.least else None

    def _title(self, text: str) -> str | None:
        lines = [line for line in text.lstrip().split("\n", 4 * TITLE_LINES)[: 4 * TITLE_LINES] if _TERMS.search(line)]
        for n in range(1, min(TITLE_LINES, len(lines)) + 1):
            if found := self._titles._match(" ".join(lines[:n])):
                return found[1]
        return None

    def licenses(self, text: str | None) -> list[str]:
        text = (text or "").lower()
        if self._titles and (title := self._title(text)):
            return [title]
        if not self._needed(text):
            return []
        paragraphs = _PARAGRAPHS.split(text)
        parts = {*_SENTENCES.split(text), *_WRAPPED.split(text), *paragraphs, text}
        names = set()
        for part in parts:
            if part and (found := self._match(part)):
                _, name, opens = found
                if opens:
                    opening, more, longer = _LONGER[name]
                    names |= {longer if more.search(rest) else name for rest in opening.split(text)[1:]} or {name}
                else:
                    names.add(name)
        return sorted(names - {RESERVED} or names)  # licences reserve rights too


def scan_licenses(
    files: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, list[str]] | None = None, least: float = LEAST_COSINE
) -> DataFrame:
    """The licences that hold for every file, from its own notices or from its folders.

    A file with a notice in its text has that licence. Any other file takes
    those of the licence files (LICENSE, COPYING and the like) in the nearest
    folder on its path that has one. A licence file without a known notice, even
    an empty one, has the licence LicenseRef-Unknown. Folders end at "/".

    Returns per row: ``path_col``, licenses (SPDX names in order, empty if
    none), basis (own, folder or none) and folder (the one inherited from). Null
    and empty texts have no notice; files without a path inherit nothing;
    repeated paths are judged row by row. Other columns are ignored.
    """
    known, titles = templates or TEMPLATES, None if templates else TITLES

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(known, least, titles)
        for batch in batches:
            found = [matcher.licenses(t) for t in batch[1].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.list_(pa.string()))], ["path", "own"])

    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"))
    scanned = staged(rows.mapInArrow(find, "path string, own array<string>"), "license-notices")
    folder = F.regexp_extract("path", "^(.*/)?[^/]*$", 1)
    file = F.regexp_extract("path", "([^/]*)$", 1)
    unknown = (F.size("own") == 0) & file.rlike(LICENSE_TEXT)
    placed = scanned.select("path", F.when(unknown, F.array(F.lit(UNKNOWN))).otherwise(F.col("own")).alias("own"), folder.alias("_folder"))
    licensed = (
        placed.where(file.rlike(LICENSE_FILE) & (F.size("own") > 0))
        .select(F.col("_folder").alias("_above"), F.explode("own").alias("_license"))
        .groupBy("_above")
        .agg(F.array_sort(F.collect_set("_license")).alias("_inherited"))  # no longer than the list of templates
    )
    # The folders on the way to a folder: every leading part of its path that ends at a slash.
    parts = F.split("_folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    )
    nearest = (
        placed.where(F.col("path").isNotNull())
        .select("_folder")
        .distinct()
        .select("_folder", F.explode(F.array_distinct(above)).alias("_above"))
        .join(licensed, "_above")
        .groupBy("_folder")
        .agg(F.max(F.struct(F.length("_above").alias("depth"), "_above", "_inherited")).alias("_near"))
    )
    own = F.size("own") > 0
    inherits = ~own & F.col("_near").isNotNull()
    return placed.join(nearest, "_folder", "left").select(
        F.col("path").alias(path_col),
        F.when(inherits, F.col("_near._inherited")).otherwise(F.col("own")).alias("licenses"),
        F.when(own, "own").when(inherits, "folder").otherwise("none").alias("basis"),
        F.when(inherits, F.col("_near._above")).alias("folder"),
    )
