"""Finding the licence of every file in a source tree.

A passage of a file states a licence if it is close to a template: the cosine of
their words' TF-IDF weights decides. A file without such a passage takes the licence
of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.6
#: Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"

#: Notices by which works state their licence, by its SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-1.0": [
        "This work is licensed under the GNU General Public License, version 1.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 1 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files, to deal in the Software without restriction",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Licences whose text is that of another and a further clause.
LONGER = {"BSD-2-Clause": "BSD-3-Clause"}


def terms(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def passages(text: str) -> Iterator[str]:
    """Every line, and every run of lines without an empty one between them."""
    for block in re.split(r"\n\s*\n", text):
        lines = block.splitlines()
        yield from lines
        if len(lines) > 1:
            yield block


class TemplateMatcher:
    """Scores passages against the templates, given how rare each word is."""

    def __init__(self, templates: dict[str, list[str]], frequencies: dict[str, int], documents: int, threshold: float):
        self.threshold = threshold
        self.frequencies, self.documents = frequencies, documents
        self.templates = [(name, self.weights(text)) for name, texts in sorted(templates.items()) for text in texts]
        self.versions = [{term for term in weights if term.isdigit()} for _, weights in self.templates]
        self.telling = self.telling_terms()

    def weights(self, text: str) -> dict[str, float]:
        """TF-IDF weights of the words, scaled to length one."""
        raw = {
            term: (1 + math.log(count)) * (math.log((1 + self.documents) / (1 + self.frequencies.get(term, 0))) + 1)
            for term, count in Counter(terms(text)).items()
        }
        length = math.sqrt(sum(w * w for w in raw.values()))
        return {term: w / length for term, w in raw.items()}

    def telling_terms(self) -> set[str]:
        """Words of which a passage needs one: all others together leave it below the threshold."""
        common = sorted({t for _, w in self.templates for t in w}, key=lambda t: (-self.frequencies.get(t, 0), t))
        weight = [0.0] * len(self.templates)
        for at, term in enumerate(common):
            weight = [sum_ + w.get(term, 0.0) ** 2 for sum_, (_, w) in zip(weight, self.templates)]
            if max(weight) >= self.threshold**2:
                return set(common[at:])
        return set()

    def best(self, text: str | None) -> tuple[str | None, float | None]:
        """The licence whose template is closest to a passage of ``text``, and how close.

        A version that the template names has to be in the passage. If another passage has the further clause of a longer licence, it is that one.
        """
        found: tuple[float, str] | None = None
        closest: dict[str, float] = {}
        if text and not self.telling.isdisjoint(terms(text)):
            for passage in passages(text):
                if self.telling.isdisjoint(terms(passage)):
                    continue
                mine = self.weights(passage)
                here: tuple[float, str] | None = None
                for (name, theirs), version in zip(self.templates, self.versions):
                    if not version <= mine.keys():
                        continue
                    score = sum(w * mine.get(term, 0.0) for term, w in theirs.items())
                    if score >= self.threshold and (here is None or score > here[0] + 1e-12):
                        here = (score, name)
                if here:
                    closest[here[1]] = max(here[0], closest.get(here[1], 0.0))
                    if found is None or here[0] > found[0] + 1e-12:
                        found = here
        if found and LONGER.get(found[1]) in closest:
            found = (closest[LONGER[found[1]]], LONGER[found[1]])
        return (found[1], found[0]) if found else (None, None)


def term_frequencies(files: DataFrame, templates: dict[str, list[str]]) -> tuple[dict[str, int], int]:
    """In how many files each word of the templates occurs, and how many files there are."""
    vocabulary = {term for texts in templates.values() for text in texts for term in terms(text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(vocabulary.intersection(terms(text or "")))
                seen[""] += 1
        yield pa.record_batch({"term": pa.array(seen.keys(), pa.string()), "files": pa.array(seen.values(), pa.int64())})

    counted = files.select("text").mapInArrow(count, "term STRING, files BIGINT").groupBy("term").agg(F.sum("files").alias("files"))
    found = {r["term"]: r["files"] for r in counted.collect()}
    return found, found.pop("", 0)


def file_licenses(
    files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """The licence of every row of ``files`` with a ``path`` and a ``text``.

    Returns all other columns as ``row``, ``path``, ``license`` (null if none is found),
    ``score`` (null unless stated), ``origin`` (``stated``, ``inherited`` or ``none``) and
    ``license_dir``, the directory inherited from. Whole texts are searched. A file states the licence
    it is closest to, the first by name among equals; of several licence files in a
    directory the closest counts, then the first by name. Null and empty texts state
    nothing, a null path inherits nothing, repeated rows are judged alike, and an empty
    table gives an empty result.
    """
    matcher = TemplateMatcher(templates, *term_frequencies(files, templates), threshold)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.best(text) for text in batch["text"].to_pylist()]
            names, scores = pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["path"], names, scores], names=["row", "path", "stated", "score"])

    rest = [c for c in files.columns if c not in ("path", "text")]
    rows = files.select(F.struct(*rest).alias("row") if rest else F.struct(F.lit(None).cast("int").alias("none")).alias("row"), "path", "text")
    schema = rows.drop("text").schema.add("stated", "string").add("score", "double")
    judged = rows.mapInArrow(match, schema).checkpoint()
    parts = F.split("path", "/")
    judged = judged.withColumn("dir", F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/"))

    named = F.element_at(parts, -1).rlike(LICENSE_FILE)
    closest = F.min(F.struct(-F.col("score"), "path", "stated"))["stated"]
    granted = judged.filter(named & F.col("stated").isNotNull()).groupBy(F.col("dir").alias("license_dir")).agg(closest.alias("granted"))

    steps = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    ancestors = judged.filter("dir is not null").select("dir").distinct().select("dir", F.explode(F.array_distinct(above)).alias("license_dir"))
    nearest = ancestors.join(granted, "license_dir").groupBy("dir").agg(
        F.max(F.struct(F.length("license_dir"), "license_dir", "granted")).alias("nearest")
    )
    origin = F.when(F.col("stated").isNotNull(), "stated").when(F.col("nearest").isNotNull(), "inherited").otherwise("none")
    return judged.join(nearest, "dir", "left").select(
        "row",
        "path",
        F.coalesce("stated", "nearest.granted").alias("license"),
        "score",
        origin.alias("origin"),
        F.when(F.col("stated").isNull(), F.col("nearest.license_dir")).alias("license_dir"),
    )
