"""Licences of files, from their headers, licence files and directories."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealroll.llm.common import Stages, small

#: Statements by which files and licence files usually name or open a licence.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "MIT License Copyright (c)",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: A licence named by its SPDX identifier, or an expression of several.
SPDX = re.compile(rb"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)")
#: A to Z are lowered, digits kept, other ASCII characters separate words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 or b == 10 else 32 for b in range(256))


def passages(text: bytes) -> Iterator[tuple[frozenset[bytes], list[bytes]]]:
    """Word sets of the lines of a text, of its paragraphs and of the whole; paragraphs with their words in order."""
    everything: set[bytes] = set()
    paragraph: list[bytes] = []
    for line in [*text.translate(_FOLD).split(b"\n"), b""]:
        words = line.split()
        if words:
            yield frozenset(words), []
            paragraph += words
        elif paragraph:
            yield frozenset(paragraph), paragraph
            everything.update(paragraph)
            paragraph = []
    yield frozenset(everything), []


class TemplateIndex:
    """Sparse TF-IDF vectors of licence templates, by word."""

    def __init__(self, templates: Mapping[str, Sequence[str]], frequencies: Mapping[bytes, int], texts: int) -> None:
        self.unseen = math.log(texts + 1) + 1
        lists = [(name, x.encode().translate(_FOLD).split()) for name, group in sorted(templates.items()) for x in group]
        sets = [(name, set(words)) for name, words in lists]
        self.sizes = [len(words) for _, words in lists]
        self.words = [words for _, words in sets]
        self.weight = {w: math.log((texts + 1) / (frequencies.get(w, 0) + 1)) + 1 for _, words in sets for w in words}
        self.names = [name for name, _ in sets]
        self.postings: dict[bytes, list[tuple[int, float]]] = {}
        self.lengths: list[float] = []
        for i, (_, words) in enumerate(sets):
            length = math.sqrt(sum(self.weight[w] ** 2 for w in words))
            self.lengths.append(length)
            for w in words:
                self.postings.setdefault(w, []).append((i, self.weight[w] / length))

    def best(self, text: bytes, threshold: float) -> tuple[str | None, float | None]:
        """The licence that the text names by identifier, or else the template closest to any passage.

        Closeness is the cosine, which must reach the threshold. Within
        paragraphs, every run of as many words as a template has is a passage too.
        """
        named = SPDX.search(text)
        if named:
            return re.sub(r"(-only|-or-later|(?<=\d)\+)(?![\w.-])", "", named[1].decode()), 1.0
        name, top = None, threshold
        for words, ordered in passages(text):
            shared = words & self.postings.keys()
            if not shared:
                continue
            known = sum(self.weight[w] ** 2 for w in shared)
            length = known + (len(words) - len(shared)) * self.unseen**2
            if known >= top * top * length:  # else no template can come closer than the shared words
                scores: Counter[int] = Counter()
                for w in shared:
                    for i, part in self.postings[w]:
                        scores[i] += part * self.weight[w]
                i, score = min(scores.items(), key=lambda x: (-round(x[1], 12), x[0]))
                score /= math.sqrt(length)
                if score > top or name is None and score >= top:
                    name, top = self.names[i], score
            if ordered:
                i, score = self._inside(ordered, shared, top)
                if i is not None:
                    name, top = self.names[i], score
        return name, top if name else None

    def _inside(self, ordered: list[bytes], shared: frozenset[bytes], top: float) -> tuple[int | None, float]:
        """The template that a run of its number of words comes closest to, if closer than ``top``."""
        held: Counter[int] = Counter()
        for w in shared:
            for i, part in self.postings[w]:
                held[i] += part * part
        best = None
        for i in sorted(held):
            size, template = self.sizes[i], self.words[i]
            if held[i] < top * top or size >= len(ordered):  # too few of its words, or no shorter run
                continue
            for start, first in enumerate(ordered):
                if first not in template:
                    continue
                words = set(ordered[start : start + size])
                common = sum(self.weight[w] ** 2 for w in words & template)
                score = common / self.lengths[i] / math.sqrt(sum(self.weight.get(w, self.unseen) ** 2 for w in words))
                if score > top + 1e-12:
                    best, top = i, score
        return best, top


def _frequencies(texts: DataFrame, vocabulary: frozenset[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many texts each word of the templates occurs, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts[b""] += 1
                counts.update(vocabulary.intersection((text.as_py() or b"").translate(_FOLD).split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    counted = texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r.word): r.n for r in counted.collect()}  # at most one row per word of the templates
    return found, found.pop(b"", 0)


def scan_licences(
    files: DataFrame,
    key: str = "path",
    path: str = "path",
    text: str = "text",
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Find the licence of every file.

    An SPDX identifier in a text names its licence. Otherwise all lines,
    paragraphs, runs of words inside them and the whole text are compared with
    the templates by TF-IDF cosine; document frequencies come from all files. A
    file without a match takes the licence of the licence files (LICENSE,
    COPYING, NOTICE and the like) of its nearest ancestor directory. Of several
    in one directory the closest match counts, then the smallest path.

    Returns per row ``key``, ``path``, ``licence``, ``score`` (null if
    inherited) and ``inherited_from``, the path of the licence file. Where
    nothing is found, all three are null. A null or empty text matches nothing;
    a null path inherits nothing. Repeated rows are returned as often as they
    occur. Other columns are not read.
    """
    stages = Stages(files.sparkSession, "licences")
    vocabulary = frozenset(w for group in templates.values() for x in group for w in x.encode().translate(_FOLD).split())
    index = TemplateIndex(templates, *_frequencies(files.select(text), vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.best(x.as_py() or b"", threshold) for x in batch.column(2).cast(pa.binary())]
            columns = [batch.column(0), batch.column(1), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "path", "licence", "score"])

    kind = files.schema[key].dataType.simpleString()
    chosen = files.select(F.col(key).alias("key"), F.col(path).alias("path"), F.col(text).alias("text"))
    scanned = chosen.mapInArrow(run, f"key {kind}, path string, licence string, score double")
    scanned = stages.keep(scanned.withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", "")))

    sources = scanned.where(F.col("licence").isNotNull() & F.rlike("path", F.lit(LICENCE_FILE))).groupBy("directory")
    sources = sources.agg(F.min(F.struct((-F.col("score")).alias("order"), "path", "licence")).alias("best"))
    sources = stages.keep(sources.select(F.col("directory").alias("ancestor"), F.col("best.path").alias("inherited_from"), F.col("best.licence").alias("passed_on")))
    open_directories = scanned.where("licence is null and directory is not null").select("directory").distinct()
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    above = open_directories.select("directory", F.explode(F.array_distinct(ancestors)).alias("ancestor")).join(small(sources), "ancestor")
    nearest = above.groupBy("directory").agg(F.max_by(F.struct("inherited_from", "passed_on"), F.length("ancestor")).alias("up"))
    out = scanned.join(small(stages.keep(nearest)), "directory", "left")
    own = F.col("licence").isNotNull()
    licence = F.coalesce("licence", "up.passed_on").alias("licence")
    out = out.select("key", "path", licence, "score", F.when(~own, F.col("up.inherited_from")).alias("inherited_from"))
    return out.withColumnRenamed("key", key) if key != path else out.drop("key")
