"""Licences of files: from notices in their own text, else from the nearest directory above.

Whole texts, their blocks, paragraphs, sentences and lines are compared with notices, standard
headers and licence texts by the cosine of sparse TF-IDF vectors. A template counts only where the
passage also names the same licence in the same version. A licence file speaks for its directory
and all below, until a nearer one does.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as resources

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import join_groups, stored, whole_text

#: The least cosine at which a passage counts as a notice.
LEAST = 0.7

# Usual notices of public licences, by their SPDX identifiers.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}

TEMPLATES["CC-BY-SA-4.0"] = ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"]
TEMPLATES["CC-BY-ND-4.0"] = ["Licensed under CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"]
TEMPLATES["CC-BY-NC-SA-4.0"] = ["Licensed under CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"]
TEMPLATES["CC-BY-NC-ND-4.0"] = ["Licensed under CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"]
TEMPLATES["CC0-1.0"] = ["Licensed under CC0 1.0", "Released under the CC0 1.0 Universal Public Domain Dedication License"]
TEMPLATES["ISC"] = ["Licensed under the ISC License", "Released under the ISC License"]
TEMPLATES["EPL-2.0"] = [
    "Licensed under the Eclipse Public License, version 2.0",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
    "available at https://www.eclipse.org/legal/epl-2.0/",
]
TEMPLATES["Unlicense"] = ["Released under the Unlicense"]
TEMPLATES["AGPL-3.0"] = ["Licensed under the GNU Affero General Public License, version 3"]
TEMPLATES["LGPL-2.1"] = ["Licensed under the GNU Lesser General Public License, version 2.1"]
TEMPLATES["BSD-2-Clause"] = ["Licensed under the BSD 2-Clause License"]

# Standard file headers: the paragraph that names the licence, and what follows it.
TEMPLATES["MPL-2.0"].append(
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License.",
)
TEMPLATES["Apache-2.0"] += [APACHE_HEADER[0], " ".join(APACHE_HEADER)]
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of "
    "the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.",
)
GNU_LICENCES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
for spdx, names in GNU_LICENCES.items():
    TEMPLATES[spdx] += [GNU_HEADER[0].format(*names), " ".join(GNU_HEADER).format(*names)]

# Whole licence texts, in files named by their identifiers.
for file in sorted(resources("fleetscope.llm").joinpath("licence_texts").iterdir(), key=lambda entry: entry.name):
    TEMPLATES[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))

#: A passage without any of these is no notice.
HINTS = ("icen", "ICEN", " CC ", "edistribut", "EDISTRIBUT", "Permission to use", "unencumbered")

#: A declared identifier, or an expression of several, is taken as it stands.
DECLARED = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)")
NOT_DECLARED = ("NONE", "NOASSERTION")

#: What a text says it is not licensed under, to the end of the clause.
DENIED = re.compile(r"(?i)\b(?:not|never|no longer)\W+(?:\w+\W+){0,2}under\b(?:(?!\n\s*\n)[^.,;]|\.(?=\d))*")

# Words that name a licence, and the one that each stands for.
NAMES = {name: name for name in "apache mit bsd isc gnu lesser affero mozilla eclipse cc cc0 unlicense nc sa nd".split()}
NAMES |= {"creative": "cc", "noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd"}
#: These name a licence only beside another name.
BESIDE = {"nc": "cc", "sa": "cc", "nd": "cc", "lesser": "gnu"}

VERSION = re.compile(r"v?(\d)(?:\.(\d))?")

#: Words of a notice at most. Longer templates are licence texts, which may name other licences too.
NOTICE_WORDS = 100

#: The licence of a directory whose licence files match no template.
UNKNOWN = "unknown"

LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"

WORD = re.compile(r"\w+(?:\.\d+)*")


def terms(line: str) -> Counter[str]:
    return Counter(WORD.findall(line.lower()))


def named(counts: Counter[str]) -> tuple[frozenset[str], frozenset[str]]:
    """The licence names and the versions, ``2`` and ``v2.0`` alike, among the terms of a passage."""
    names = {NAMES[term] for term in counts if term in NAMES}
    versions = {f"{found[1]}.{found[2] or 0}" for term in counts if (found := VERSION.fullmatch(term))}
    return frozenset(name for name in names if BESIDE.get(name, name) in names), frozenset(versions)


def passages(text: str) -> set[str]:
    """What may be a notice in ``text``: all of it, its blocks between blank lines, their paragraphs, and sentences and lines.

    Line breaks within a passage don't matter, and neither do comment signs, as they are no words.
    """

    def hinted(parts: list[str]) -> list[str]:
        return [part for part in parts if any(hint in part for hint in HINTS)]

    found = set(hinted([text]))
    for block in hinted(re.split(r"\n\s*\n", text)) if found else []:
        found.add(block)
        for paragraph in hinted(re.split(r"\n[^\w\n]*(?=\n)", block)):
            found.add(paragraph)
            found.update(hinted(re.split(r"(?<=[^\W\d]\.)\s", paragraph)))
            found.update(hinted(re.split(r"\n|(?<=[^\W\d]\.) ", paragraph)))
    return found


VOCABULARY = frozenset(term for notices in TEMPLATES.values() for notice in notices for term in terms(notice))


class Notices:
    """The templates as unit vectors, under the corpus' own weights of terms."""

    def __init__(self, documents: int, holding: dict[str, int]):
        self.rarest = math.log(documents + 1) + 1
        self.rarity = {term: math.log((documents + 1) / (holding.get(term, 0) + 1)) + 1 for term in VOCABULARY}
        self.templates = [
            (licence, self._unit(counts), *named(counts), counts.total() > NOTICE_WORDS)
            for licence, notices in TEMPLATES.items()
            for counts in map(terms, notices)
        ]

    def _unit(self, counts: Counter[str]) -> dict[str, float]:
        """Terms outside the templates count as the rarest: they only make a line less like any of them."""
        vector = {term: (1 + math.log(n)) * self.rarity.get(term, self.rarest) for term, n in counts.items()}
        length = math.sqrt(sum(x * x for x in vector.values()))
        return {term: x / length for term, x in vector.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence that ``text`` declares by its identifier, else the one whose template is closest to any passage, if close enough."""
        declared = DECLARED.search(text)
        if declared and declared[1] not in NOT_DECLARED:
            return " ".join(declared[1].split()), 1.0
        found = (None, 0.0)
        for passage in sorted(passages(DENIED.sub(" ", text))):
            counts = terms(passage)
            names, versions = named(counts)
            vector = self._unit(counts)
            for licence, template, its_names, its_versions, is_long in self.templates:
                if not (its_names <= names if is_long else its_names == names) or not its_versions <= versions:
                    continue
                less, more = sorted((vector, template), key=len)
                cosine = sum(x * more.get(term, 0.0) for term, x in less.items())
                if cosine > max(found[1], LEAST):
                    found = (licence, cosine)
        return found


def _holding(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many of this task's texts each template term stands; all texts under the empty term."""
    counts: Counter[str] = Counter()
    for frame in frames:
        for text in frame["text"]:
            counts.update(VOCABULARY.intersection(WORD.findall(text.lower())))
            counts[""] += 1
    if counts:
        yield pd.DataFrame(list(counts.items()), columns=["term", "n"])


def licensed_files(files: DataFrame) -> DataFrame:
    """Find the licence of each of ``files (path, text)``.

    Returns ``path``, ``own_licence`` with its ``cosine`` (null where no passage is a notice),
    ``licence`` and ``licence_from``: the file itself, or the directory it inherits from. If a
    directory has several licence files, the closest notice counts, then the first path; if none
    of them has a notice, the licence is ``UNKNOWN``. NOTICE files speak for themselves only. Null
    texts are empty; a null path inherits nothing; rows that repeat are returned each time.
    Other columns are not read.
    """
    rows = files.select("path", whole_text("text").alias("text"))
    # One count for each template term comes back.
    holding = dict(rows.select("text").mapInPandas(_holding, "term string, n long").groupBy("term").agg(F.sum("n")).collect())
    notices = Notices(holding.pop("", 0), holding)

    @F.pandas_udf("licence string, cosine double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([notices.best(text) for text in texts], columns=["licence", "cosine"])

    own = rows.select("path", closest("text").alias("own")).select("path", F.col("own.licence").alias("own_licence"), "own.cosine")
    folder = F.regexp_replace(F.regexp_extract("path", r"^(.*)/[^/]*$", 1), "/+$", "")
    own = stored(own.withColumn("folder", folder))
    speaks = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE)
    order = F.struct(F.when(F.col("own_licence").isNotNull(), -F.col("cosine")).otherwise(0.0), "path")
    said = F.coalesce("own_licence", F.lit(UNKNOWN))
    spoken = own.where(speaks).groupBy(F.col("folder").alias("above")).agg(F.min_by(said, order).alias("inherited"))

    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (
        own.where("folder IS NOT NULL")
        .groupBy("folder")
        .agg(F.count("*").alias("files"))
        .select("folder", "files", F.explode(F.array_distinct(above)).alias("above"))
        .join(spoken, "above")
        .groupBy("folder", "files")
        .agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("nearest"))
    )
    found = join_groups(own, stored(nearest), "folder", "files")
    return found.select(
        "path",
        "own_licence",
        F.when(F.col("own_licence").isNotNull(), F.col("cosine")).alias("cosine"),
        F.coalesce("own_licence", "nearest.inherited").alias("licence"),
        F.when(F.col("own_licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("licence_from"),
    )
