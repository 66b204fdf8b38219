"""Licences of files: from a notice in the file itself, or else from the nearest directory above it.

Whole files and the comments at their top are compared with full licence texts and standard headers,
by the cosine of their TF-IDF vectors. Where none is like them, passages that use the words of licence notices are
compared with one-line notices in the same way. A licence file speaks for its directory, and a file without a notice of
its own inherits from the nearest directory above it that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from importlib.resources import files as resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIKE_ENOUGH = 0.7
WHOLE_ENOUGH = 0.8  # likeness of a whole text or header to a full template
REACH = 8  # words between two licence words of one passage
#: Short notices by SPDX identifier, as they stand in file headers and at the top of licence files.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "ISC": "Released under the ISC License",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "Proprietary": "Copyright. All rights reserved",
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public
License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details.
You should have received a copy of the GNU {0}General Public License along with this program. If not, see the licenses"""
#: Standard file headers; those of one family differ only in name and version, so these decide.
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format("", "2")), ("GPL-3.0", GNU_HEADER.format("", "3")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser ", "3")), ("AGPL-3.0", GNU_HEADER.format("Affero ", "3")),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]
FULL_TEXTS = ("Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-3.0", "MIT", "MPL-2.0")
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _terms(text: str) -> list[str]:
    """Lower-case words; licensed, licence and the like are one term."""
    return [re.sub(r"^licen[sc]e[ds]?$", "license", w) for w in _WORD.findall(text.lower())]


_TEMPLATES = {name: Counter(_terms(notice)) for name, notice in NOTICES.items()}
_FOUND_IN = Counter(term for terms in _TEMPLATES.values() for term in terms)
_RAREST = 1 + math.log(len(_TEMPLATES) + 1)


def _weigh(terms: Counter, found_in: Counter = _FOUND_IN, templates: int = len(_TEMPLATES), least: float = 1.0) -> dict[str, float]:
    """A unit vector; a term of no template weighs as much as one of a single template."""
    vector = {t: n * (least + math.log((templates + 1) / max(1, found_in[t]))) for t, n in terms.items()}
    length = math.sqrt(sum(v * v for v in vector.values())) or 1.0
    return {t: v / length for t, v in vector.items()}


_VECTORS = {name: _weigh(terms) for name, terms in _TEMPLATES.items()}
#: Words that every template has at least one of; a passage without them is like none.
_CUE = re.compile(r"\b(?:licen[sc]|copyright|mozilla|cc0|public domain)")


#: Words that every full template has at least one of.
_WHOLE_CUE = re.compile(r"permission|redistribut|licen[sc]e", re.IGNORECASE)
_TOP_COMMENT = re.compile(r"\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:#|//|--|;|%)[^\n]*+))++", re.DOTALL)
#: Whose copyright it is says nothing about the licence.
_HOLDER = re.compile(r"copyright\s*(?:\(c\)|©|[0-9]{4})[^\n]{0,80}", re.IGNORECASE)
_BLANK_LINE = re.compile(r"\n[^\w\n]*(?=\n)")


@cache
def _full_templates() -> tuple[list[tuple[str, dict[str, float]]], Counter, int]:
    """Full texts and headers as vectors, with the number of templates that hold each term."""
    folder = resources("barlake.llm") / "license_texts"
    texts = [(name, (folder / f"{name}.txt").read_text("utf-8")) for name in FULL_TEXTS]
    full = dict(texts)
    # These two differ from a text at hand by a clause, or by the licence's name and little else.
    texts.append(("BSD-2-Clause", re.sub(r"(?s)\n3\. .*?(?=\nTHIS SOFTWARE)", "\n", full["BSD-3-Clause"])))
    texts.append(("AGPL-3.0", re.sub(r"(?i)GNU General", "GNU Affero General", full["GPL-3.0"])))
    counted = [(name, Counter(_terms(_HOLDER.sub("", text)))) for name, text in texts + HEADERS]
    found_in = Counter(term for _, terms in counted for term in terms)
    return [(name, _weigh(terms, found_in, len(counted), 0.0)) for name, terms in counted], found_in, len(counted)


def whole_license(text: str) -> tuple[str, float] | None:
    """The licence whose full text or standard header the text, or the end of its top comment, is."""
    if not _WHOLE_CUE.search(text):
        return None
    templates, found_in, n = _full_templates()
    passages = [Counter(_terms(_HOLDER.sub("", text)))]
    top = _TOP_COMMENT.match(text)
    if top:  # a description or copyright lines may come before the licence
        terms: Counter = Counter()
        for paragraph in reversed(_BLANK_LINE.split(top[0])):
            terms = terms + Counter(_terms(_HOLDER.sub("", paragraph)))
            passages.append(terms)
    best = ("", 0.0)
    for passage in passages:
        vector = _weigh(passage, found_in, n, 0.0)  # in whole texts, common words would outweigh the rest
        for name, template in templates:
            best = max(best, (name, sum(v * template.get(t, 0.0) for t, v in vector.items())), key=lambda x: x[1])
    return best if best[1] >= WHOLE_ENOUGH else None


def notices(text: str | None) -> Iterator[tuple[str, float]]:
    """The licence that a text is or begins with, or else those that its passages name, each with its likeness."""
    whole = whole_license(text or "")
    if whole:
        yield whole
        return
    text = (text or "").lower()
    end = 0
    for cue in _CUE.finditer(text):
        if cue.start() < end:
            continue
        before = _terms(text[max(0, cue.start() - 80) : cue.start()].rpartition("\n")[2])[-REACH:]
        line = text[cue.start() : cue.start() + 160].partition("\n")[0]
        after = _terms(line)[: 2 * REACH]
        end = cue.start() + len(line) // 2
        own = [t in _FOUND_IN for t in before + after]
        first = next(i for i in range(len(own)) if all(own[i : len(before)]) or i == len(before))
        best = ("", 0.0)
        for last in range(len(before) + 1, len(own) + 1):
            if own[last - 1]:
                vector = _weigh(Counter((before + after)[first:last]))
                for name, template in _VECTORS.items():
                    likeness = sum(v * template.get(t, 0.0) for t, v in vector.items())
                    best = max(best, (name, likeness), key=lambda x: x[1])
        if best[1] >= LIKE_ENOUGH:
            yield best


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file: ``path``, ``license``, ``score``, ``inherited_from``.

    A file's own notice comes first, the one most like its template if there are several.
    Otherwise ``inherited_from`` names the licence file above it; of several in one directory
    the best match counts, then the first by name. Files without either have nulls, as have
    null paths without a notice. Repeated rows stay repeated.
    """

    def scan(batches):
        for batch in batches:
            found = [max(notices(t), key=lambda x: (x[1], x[0]), default=(None, None)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["path"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["path", "license", "score"],
            )

    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"))
    own = rows.mapInArrow(scan, "path string, license string, score double")
    own = own.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))

    best = F.max_by(F.struct("license", "score", "path"), F.struct("score", F.lit(-1) * F.length("path"), "license"))
    granted = own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy("directory").agg(best.alias("grant"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    lines = own.where("directory is not null").select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = lines.join(granted.withColumnRenamed("directory", "above"), "above").groupBy("directory")
    nearest = nearest.agg(F.max_by("grant", F.length("above")).alias("grant"))
    named = F.col("license").isNotNull()
    return own.join(nearest, "directory", "left").select(
        "path", F.coalesce("license", "grant.license").alias("license"), F.coalesce("score", "grant.score").alias("score"),
        F.when(~named, F.col("grant.path")).alias("inherited_from"),
    )
