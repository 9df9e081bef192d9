"""Which licence covers each file of a source tree.

The words of a file, across its line breaks, are compared with the notices of known
licences: every window as long as a notice, by the cosine of their TF-IDF vectors.
A notice is so found wherever it stands, also within a long line.  A file without a
notice of its own inherits the licence of the nearest directory above it that has a
licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import written

# Without its first words, which name the program.
_GNU_HEADER = ("free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
               "the Free Software Foundation, either version {{{}}} of the License, or (at your option) any later version.")


def _gnu(name: str, version: str, title: str) -> tuple[str, ...]:
    """Notices of a GNU licence: its source header, its title and a short mention."""
    return (_GNU_HEADER.format(name, version), f"GNU {name} License Version {{{version}}}, {title}",
            f"This work is licensed under the GNU {name} License, version {{{version}}}.")


def _text(name: str) -> str:
    """The whole text of a licence."""
    return package_files(__package__).joinpath("notices", f"{name}.txt").read_text(encoding="utf-8")


# Notices by which files declare their licence, by SPDX identifier.  Words in braces name
# the licence: without them, a notice could be any other licence's.
NOTICES = {
    "Apache-2.0": ("Licensed under the {Apache} License, Version {2.0}.",
                   "{Apache} License Version {2.0}, January 2004 http://www.apache.org/licenses/",
                   "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License.", _text("Apache-2.0")),
    "MIT": ("Released under the {MIT} License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", _text("MIT")),
    "ISC": ("Released under the {ISC} License.", _text("ISC")),
    "GPL-2.0": (*_gnu("{General} {Public}", "2", "June 1991"), _text("GPL-2.0")),
    "GPL-3.0": (*_gnu("{General} {Public}", "3", "29 June 2007"), _text("GPL-3.0")),
    "LGPL-2.1": (*_gnu("{Lesser} General Public", "2.1", "February 1999"), _text("LGPL-2.1")),
    "LGPL-3.0": (*_gnu("{Lesser} General Public", "3", "29 June 2007"), _text("LGPL-3.0")),
    # But for one section, its text is that of the GPL under another name.
    "AGPL-3.0": (*_gnu("{Affero} General Public", "3", "19 November 2007"),
                 re.sub(r"(?i)GNU General", "GNU Affero General", _text("GPL-3.0"))),
    "MPL-2.0": ("Licensed under the {Mozilla} Public License, Version {2.0}.", "{Mozilla} Public License Version {2.0}",
                "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", _text("MPL-2.0")),
    "BSD-2-Clause": (_text("BSD-2-Clause"),),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
                     _text("BSD-3-Clause")),
    "CC-BY-NC-4.0": ("Licensed under CC {BY-NC} {4.0}.",
                     "This work is licensed under a Creative Commons {Attribution-NonCommercial} {4.0} International License.",
                     "Creative Commons {Attribution-NonCommercial} {4.0} International Public License By exercising the Licensed "
                     "Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative "
                     "Commons Attribution-NonCommercial 4.0 International Public License (\"Public License\")."),
}
# Names of files whose licence covers their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"
LEAST_COSINE = 0.7
# A notice of this many words tells licences apart that begin alike, so it counts before shorter ones.
LONG_NOTICE = 20
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_TAG = re.compile(r"spdx-license-identifier:[ \t(]*([a-z0-9.-]+?)(?:-only|-or-later|\+)?(?![a-z0-9.+-])")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """The sum of every ``width`` values in a row."""
    total = np.r_[0, np.cumsum(values)]
    return total[width:] - total[:-width]


def _window_squares(places: list[int], squares: list[float], width: int) -> np.ndarray:
    """The squared length of the vector of every ``width`` words in a row."""
    counts, total, found = [0] * len(squares), 0.0, []
    for k, word in enumerate(places):
        total += squares[word] * (2 * counts[word] + 1)
        counts[word] += 1
        if k >= width:
            word = places[k - width]
            total -= squares[word] * (2 * counts[word] - 1)
            counts[word] -= 1
        found.append(total)
    return np.array(found[width - 1:])


def _document_frequencies(files: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many files each word of the notices occurs; one row per word reaches the driver."""
    known = set(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(known.intersection(_WORD.findall((text.as_py() or "").lower())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])

    rows = files.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word: row["n"] for row in rows.collect()}


def match_notices(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """The best notice of each file that has one: ``path``, ``licence`` and ``score``.

    An SPDX tag counts first, then long notices, then short ones; of these the best score.
    A word's weight is its inverse document frequency over all files; a word that no
    notice has weighs as much as one that occurs in a single file.
    """
    known = [(name, _words(text), set(_words(" ".join(re.findall(r"{(.*?)}", text)))))
             for name, texts in notices.items() for text in texts]
    column = {word: k for k, word in enumerate(sorted({w for _, words, _ in known for w in words}))}
    frequencies = _document_frequencies(files, list(column))
    rarest = math.log(1 + files.count())
    weight = np.array([rarest - math.log(1 + frequencies[w]) + 0.1 if w in frequencies else rarest for w in column] + [rarest])
    # One row of unit length for each notice; the last column stands for all other words.
    table = np.zeros((len(known), len(weight)))
    for row, (_, words, _) in zip(table, known):
        for word, n in Counter(words).items():
            row[column[word]] = n * weight[column[word]]
        row /= math.sqrt(row @ row) or 1.0
    shares = np.square(table)
    tags = {name.lower(): name for name in notices}

    def best_match(text: str) -> tuple[bool, float, str]:
        """Whether the best notice is a long one, its cosine and its licence."""
        for tag in _TAG.findall(text):
            if tag in tags:
                return True, 1.0, tags[tag]
        words, best = _WORD.findall(text), (False, 0.0, "")
        distinct = {word: k for k, word in enumerate(dict.fromkeys(words))}
        columns = np.array([column.get(word, len(column)) for word in distinct], np.int64)
        # No window comes nearer to a notice than the words that the text shares with it.
        near = np.flatnonzero(shares[:, columns[columns < len(column)]].sum(axis=1) >= LEAST_COSINE ** 2)
        near = [k for k in near.tolist() if known[k][2] <= distinct.keys()]
        if near:
            places = [distinct[word] for word in words]
            order, weights = np.array(places), weight[columns]
            squares = np.square(weights)
        for k in near:
            name, notice, naming = known[k]
            width = min(len(notice), len(words))
            products = _window_sums((table[k, columns] * weights)[order], width)
            for word in naming:
                products[_window_sums(order == distinct[word], width) == 0] = 0.0
            # Repeated words only add to a window's length, so this is the most that its cosine can be.
            if (products >= LEAST_COSINE * np.sqrt(_window_sums(squares[order], width)) - 1e-6).any():
                lengths = np.sqrt(np.maximum(_window_squares(places, squares.tolist(), width), 1e-9))
                score = round(float((products / lengths).max()), 9)
                if score >= LEAST_COSINE:
                    best = max(best, (len(notice) >= LONG_NOTICE, score, name))
        return best

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                _, score, name = best_match((text.as_py() or "").lower())
                if name:
                    found.append((path, name, score))
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))],
                ["path", "licence", "score"])

    return files.select("path", "text").mapInArrow(match, "path string, licence string, score double")


def file_licences(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """The licence of every file and where it comes from.

    ``files`` has ``path`` (unique, with ``/`` between directories) and ``text``;
    other columns are ignored.  Returns ``path``, ``licence``, ``score`` (the
    cosine of its notice) and ``declared_in``, the file with that notice: the file
    itself or the licence file of the nearest directory above.  They are null if
    there is neither.  If a directory has several licence files, the one with the
    best score counts, then the first by path.  A null text has no notice; rows
    without a path are left out.
    """
    files = files.select("path", "text").where("path is not null")
    own = written(match_notices(files, notices), "notices")
    directory = F.regexp_replace("path", r"/?[^/]*$", "")

    best = F.min(F.struct(-F.col("score"), "path", "licence", "score")).alias("x")
    covered = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(best)
    # Each directory looks up all directories above it once; its files then share the answer.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (files.select(directory.alias("directory")).distinct().withColumn("above", F.explode(F.array_distinct(above)))
               .join(covered, "above").groupBy("directory").agg(F.max_by("x", F.length("above")).alias("x")))
    rows = files.select("path", directory.alias("directory")).join(own, "path", "left").join(nearest, "directory", "left")
    has_own = F.col("licence").isNotNull()
    return rows.select("path", F.coalesce("licence", "x.licence").alias("licence"),
                       F.coalesce("score", "x.score").alias("score"),
                       F.when(has_own, F.col("path")).otherwise(F.col("x.path")).alias("declared_in"))
