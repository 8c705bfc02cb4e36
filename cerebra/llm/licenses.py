"""Licences of files: notices compared with templates, else the licence of the nearest directory above."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.llm.words import text_blocks
from cerebra.session import new_work_dir
from cerebra.sources.tables import read_table

# Notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted under the BSD License",
    "CC-BY-4.0": "Licensed under a Creative Commons Attribution license, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under a Creative Commons Attribution ShareAlike license, CC BY-SA 4.0",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
           "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.")
# Paragraphs that stand at the head of source files.
HEADERS = [
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + ' Unless required by applicable law or agreed to in writing, software distributed under the License is '
     'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
     "specific language governing permissions and limitations under the License."),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public License", "3")),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
     "promote products derived from this software without specific prior written permission."),
    ("GPL-2.0-or-later", _GNU.format("General Public License", "2")),
    ("GPL-3.0-or-later", _GNU.format("General Public License", "3")),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License", "3")),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
     'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, '
     "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
     "to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
# Whole licences, a file for each.
TEXTS = Path(__file__).with_name("license_texts")
MIN_SIMILARITY = 0.75
# Share of words that a file has in common with a whole licence.
MIN_SHARED = 0.95
# Licences of so many words have near twins, which their titles tell apart.
TITLED_WORDS = 900
# Notices may be wrapped over so many lines.
WRAPPED_LINES = 3
# A file whose words stand in notices to this part at least is a licence file and covers its directory.
LICENSE_FILE_SHARE = 0.5

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_COPYRIGHT = re.compile(r"\W*(copyright\b|\(c\)|all rights reserved)", re.IGNORECASE)


def _words(text: str) -> Counter[str]:
    return Counter(_WORD.findall(text.lower()))


def _terms(lines: list[str]) -> Counter[str]:
    """Words of the lines that do not name an owner."""
    return _words("\n".join(line for line in lines if not _COPYRIGHT.match(line)))


class Notices:
    """Sparse TF-IDF vectors of the templates; rare words tell templates apart, unknown ones count as rarest."""

    def __init__(self, templates: list[tuple[str, str]]):
        counts = [(name, _words(text)) for name, text in templates]
        seen = Counter(w for _, c in counts for w in c)
        self.idf = {w: math.log((1 + len(counts)) / n) for w, n in seen.items()}
        self.unknown = math.log(1 + len(counts))
        self.weights: dict[str, list[tuple[tuple[str, int], float]]] = {}
        for i, (name, words) in enumerate(counts):
            norm = math.sqrt(sum((n * self.idf[w]) ** 2 for w, n in words.items()))
            for w, n in words.items():
                self.weights.setdefault(w, []).append(((name, i), n * self.idf[w] / norm))

    def best(self, words: Counter[str]) -> tuple[float, str]:
        """(cosine, licence) of the template most similar to ``words``.

        If their unknown words rule MIN_SIMILARITY out, the most that the cosine can be, without a licence.
        """
        shared = words.keys() & self.idf.keys()
        known = sum((words[w] * self.idf[w]) ** 2 for w in shared)
        most = math.sqrt(known / (known + (len(words) - len(shared)) * self.unknown ** 2)) if known else 0.0
        if most < MIN_SIMILARITY:
            return most, ""
        scores: Counter[tuple[str, int]] = Counter()
        for w in shared:
            for name, weight in self.weights[w]:
                scores[name] += words[w] * self.idf[w] * weight
        norm = math.sqrt(sum((n * self.idf.get(w, self.unknown)) ** 2 for w, n in words.items()))
        return max(((s / norm, name) for (name, _), s in scores.items()), default=(0.0, ""))


class WholeTexts:
    """Whole licences, compared by the words they share with a file."""

    def __init__(self, texts: dict[str, str]):
        self.texts = []
        for name, text in texts.items():
            words = _terms(text.split("\n"))
            title = text.strip().split("\n")[0].strip() if words.total() >= TITLED_WORDS else ""
            self.texts.append((name, title, words, words.total()))

    def best(self, text: str, lines: list[str], size: int) -> tuple[float, str]:
        """(share of common words, licence) of the most similar licence; share 0 if none is similar enough."""
        # Lines that name owners are not compared, so the file may be longer by those.
        near = [t for t in self.texts if size >= MIN_SHARED / (2 - MIN_SHARED) * t[3] and t[1] in text]
        if not near:
            return 0.0, ""
        words = _terms(lines)
        size = words.total()
        found = ((2 * (words & have).total() / (size + n), name) for name, _, have, n in near if 2 * min(size, n) >= MIN_SHARED * (size + n))
        return max((x for x in found if x[0] >= MIN_SHARED), default=(0.0, ""))


class Scanner:
    """Finds the licence of a text by its lines, wrapped notices, paragraphs and as a whole."""

    def __init__(self, templates: dict[str, str], headers: list[tuple[str, str]], texts: dict[str, str]):
        self.notices, self.headers, self.texts = Notices([*templates.items()]), Notices(headers), WholeTexts(texts)

    def scan(self, text: str) -> tuple[str | None, float | None, bool]:
        """(licence, similarity, whether the text is a licence file)."""
        lines = text.split("\n")
        words = [_WORD.findall(line) for line in text.lower().split("\n")]
        sizes = [len(w) for w in words]
        score, name = self.texts.best(text, lines, sum(sizes))
        if name:
            return name, score, True
        own = [self.notices.best(Counter(w)) for w in words]
        found = [(*x, i, i + 1) for i, x in enumerate(own)]
        # Joined lines are no more similar to a template than the root of their summed squares.
        for n in range(2, WRAPPED_LINES + 1):
            for i in range(len(lines) - n + 1):
                if sum(s * s for s, _ in own[i:i + n]) >= MIN_SIMILARITY ** 2 and max(own[i:i + n])[0] < MIN_SIMILARITY:
                    found.append((*self.notices.best(Counter(chain.from_iterable(words[i:i + n]))), i, i + n))
        first = 0
        for i, size in enumerate([*sizes, 0]):
            if not size or _COPYRIGHT.match(lines[i]):
                if first < i:
                    found.append((*self.headers.best(Counter(chain.from_iterable(words[first:i]))), first, i))
                first = i + 1
        found = [x for x in found if x[0] >= MIN_SIMILARITY]
        if not found:
            return None, None, False
        score, name, *_ = max(found)
        inside = {i for _, _, a, b in found for i in range(a, b)}
        return name, score, sum(sizes[i] for i in inside) >= LICENSE_FILE_SHARE * sum(sizes)


def _notices(files: DataFrame, templates: dict[str, str] | None) -> DataFrame:
    """(id, path, license, similarity, is_license_file) of each row of ``files``; license is null without a notice."""

    texts = {} if templates else {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates or TEMPLATES, [] if templates else HEADERS, texts)
        for rows, block in text_blocks(batches):
            found = [scanner.scan(text.decode("utf-8", "replace")) for text in block]
            name, score, whole = zip(*found)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("path"), pa.array(name, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(whole)], ["id", "path", "license", "similarity", "is_license_file"])

    return files.select("id", "path", "text").mapInArrow(
        run, "id long, path string, license string, similarity double, is_license_file boolean")


def file_licenses(files: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """(id, path, license, similarity, inherited_from), a row for each row of ``files`` (id, path, text).

    A file that is a whole licence has that one, others the licence of the line,
    wrapped notice or header paragraph most similar to a template.  ``templates``
    replaces all of these by one-line notices.  A file without any has that of the nearest directory above it that holds a licence
    file; ``inherited_from`` names the directory.  Of several licence files in a
    directory the most similar counts, then the first by licence name.  Null
    texts and paths have no notice and no directory; repeated rows all stay.
    """
    spark = files.sparkSession
    work = new_work_dir(spark, "licenses")
    _notices(files, templates).write.parquet(work)
    own = spark.read.parquet(work).withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    granted = own.where("is_license_file AND directory IS NOT NULL").groupBy("directory").agg(
        F.min_by("license", F.struct(-F.col("similarity"), "license")).alias("directory_license"))
    # Every directory is joined to those above it; there are far fewer directories than files.
    directories = own.select("directory").distinct()
    parts = F.split("directory", "/")
    above = directories.select(F.col("directory").alias("below"), F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("directory")).distinct()
    nearest = above.join(granted, "directory").groupBy(F.col("below").alias("directory")).agg(
        F.max_by(F.struct("directory", "directory_license"), F.char_length("directory")).alias("from"))
    return own.join(nearest, "directory", "left").select(
        "id", "path", F.coalesce("license", "from.directory_license").alias("license"), "similarity",
        F.when(F.col("license").isNull(), F.col("from.directory")).alias("inherited_from"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document; its source and language are its directories."""
    docs = read_table(spark, folder, "documents")
    return file_licenses(docs.select(F.col("doc_id").cast("long").alias("id"), F.concat_ws("/", "source", "lang", "doc_id").alias("path"), "text")
                         ).withColumnRenamed("id", "doc_id")
