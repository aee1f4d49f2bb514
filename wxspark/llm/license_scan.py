"""Licences of files: notices, headers and full texts found by TF-IDF cosine, and licence files inherited down the directory tree.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, Window, functions as F

from wxspark.session import stage

#: Short notices by which files state their licence, by SPDX identifier where there is one.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Licensed under the BSD 3-Clause License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "proprietary": ["All rights reserved."],
}
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.

You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
#: Standard headers of source files. The first paragraph alone states the licence too.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "GPL-2.0-or-later": _GNU.format("General Public License", "2"),
    "GPL-3.0-or-later": _GNU.format("General Public License", "3"),
    "LGPL-2.1-or-later": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0-or-later": _GNU.format("Lesser General Public License", "3"),
    "AGPL-3.0-or-later": _GNU.format("Affero General Public License", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
TERM = r"[\p{L}\p{N}]+"
#: Words of which every header and full text has one; a text without them is compared with the short notices only.
MARKERS = r"(?i)licen[sc]e|permission|redistribution"
COPYRIGHT = r"(?im)^[^\p{L}\p{N}\n]*copyright\b[^\n]*$"
#: The comments at the beginning of a source file.
COMMENTS = r"""^(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"{3}(?s:.*?)\"{3}|(?:#|//|--|;|%)[^\n]*+))++"""
FILE_NAME = r"(?i)(^|/)((un)?licen[sc]e|copying)([._-][^/]*)?$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _split(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def full_texts() -> dict[str, str]:
    """The licence texts that come with the package, by SPDX identifier."""
    return {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in resources.files("wxspark.llm").joinpath("licenses").iterdir() if x.name.endswith(".txt")}


def _long_templates() -> list[tuple[str, set[str]]]:
    texts = [*full_texts().items(), *HEADERS.items(), *((name, header.split("\n\n")[0]) for name, header in HEADERS.items())]
    return [(name, set(_split(re.sub(r"(?im)^[\W_]*copyright\b.*$", "", text)))) for name, text in sorted(texts)]


def _parts(text: Column) -> Column:
    """The distinct terms of the whole text, of its first comments, and of each paragraph that may state a licence."""
    own = F.regexp_replace(text, COPYRIGHT, "")
    paragraphs = F.filter(F.split(own, r"\n[^\p{L}\p{N}\n]*\n"), lambda x: x.rlike(MARKERS))
    return F.transform(F.concat(F.array(own, F.regexp_extract(own, COMMENTS, 0)), paragraphs), lambda x: F.array_distinct(_terms(x)))


def _long_matches(parts: DataFrame, templates: list[tuple[str, set[str]]], weight: dict[str, float], unknown: float, similarity: float) -> DataFrame:
    """The best header or full text for each ``_id``, by a join of the parts' terms with the templates' terms."""
    spark = parts.sparkSession
    square = {term: weight[term] ** 2 for _, own in templates for term in own}
    index = [(term, value, [-1, *(i for i, (_, own) in enumerate(templates) if term in own)]) for term, value in sorted(square.items())]
    terms = F.broadcast(spark.createDataFrame(index, "term string, square double, templates array<int>"))
    sizes = F.broadcast(spark.createDataFrame([(i, name, sum(square[x] for x in own)) for i, (name, own) in enumerate(templates)], "template int, license string, size double"))
    sums = (
        parts.select("_id", F.posexplode("_parts").alias("part", "terms"))
        .select("_id", "part", F.explode("terms").alias("term"))
        .join(terms, "term", "left")
        .select("_id", "part", F.coalesce("square", F.lit(unknown**2)).alias("square"), F.explode(F.coalesce("templates", F.array(F.lit(-1)))).alias("template"))
        .groupBy("_id", "part", "template")  # template -1 is the part itself
        .agg(F.sum("square").alias("shared"))
    )
    scores = (
        sums.groupBy("_id", "part")
        .agg(F.max(F.when(F.col("template") == -1, F.col("shared"))).alias("whole"), F.collect_list(F.struct("template", "shared")).alias("all"))
        .select("_id", "part", "whole", F.inline("all"))
        .join(sizes, "template")
        .select("_id", "part", "license", F.round(F.col("shared") / F.sqrt(F.col("whole") * F.col("size")), 6).alias("score"))
        .where(F.col("score") >= similarity)
    )
    best = F.max_by(F.struct("score", "license"), F.struct(-F.least("part", F.lit(2)), "score", "license"))
    return scores.groupBy("_id").agg(best.alias("_long"), (F.min("part") == 0).alias("_whole"))


def _needed(templates: list[tuple[str, list[str]]], weight: dict[str, float], similarity: float) -> str:
    """A pattern for lines that may reach ``similarity``.

    A line without a notice's heaviest terms can't, since the others alone make up
    less than that share of the notice's length.
    """
    heavy = set()
    for _, terms in templates:
        left = similarity**2 * sum(weight[term] ** 2 for term in set(terms))
        for term in sorted(set(terms), key=weight.get):
            left -= weight[term] ** 2
            if left <= 1e-9:
                heavy.add(term)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}])({'|'.join(sorted(heavy))})(?![\p{{L}}\p{{N}}])"


def _best(line: Column, templates: list[tuple[str, list[str]]], weight: dict[str, float], unknown: float) -> Column:
    """The notice with the greatest cosine to ``line``, as struct<score, license>."""
    squares = F.create_map(*(F.lit(x) for term in sorted(weight) for x in (term, weight[term] ** 2)))
    length = lambda terms: F.aggregate(terms, F.lit(0.0), lambda total, term: total + squares[term])

    def compare(terms: Column) -> Column:
        known = F.array_intersect(terms, F.lit(sorted(weight)))
        whole = length(known) + (F.size(terms) - F.size(known)) * unknown**2
        scores = []
        for name, own in templates:
            size = sum(weight[term] ** 2 for term in set(own))
            score = length(F.array_intersect(terms, F.lit(sorted(set(own))))) / F.sqrt(whole * size)
            scores.append(F.struct(F.round(score, 6).alias("score"), F.lit(name).alias("license")))
        return F.array_max(F.array(*scores))

    return F.transform(F.array(F.array_distinct(_terms(line))), compare)[0]


def scan_licenses(
    files: DataFrame, path: str = "path", text: str = "text", notices: dict[str, list[str]] | None = None, similarity: float = 0.8
) -> DataFrame:
    """The licence of every file: its columns but the text, with ``license``, ``license_score``, ``license_origin`` and ``license_path``.

    Each line of a file is compared with each notice by the cosine of their TF-IDF
    vectors, in which a term counts once. The best line at ``similarity`` or more
    gives the file's own licence (origin ``header``). The whole text, the comments
    at its beginning and its paragraphs are compared with standard headers and full
    licence texts in the same way; these come before one-line notices, and
    "proprietary" comes last. A file is a licence file if it is named like one, is a
    licence text as a whole, or has no other line with a word. Its licence also holds for the files in and
    below its directory that state none (origin ``inherited``, with the licence
    file's path): the nearest directory wins, then the higher score, then the
    first path. Document frequencies come from all files; a term outside the
    notices weighs as much as one found in a single file. Files without a licence
    get nulls. A null text has no lines, and a file with a null path is in no
    directory. Input columns with the names of added ones are replaced.
    """
    notices = notices or NOTICES
    templates = [(name, _split(notice)) for name, some in notices.items() for notice in some]
    long_templates = _long_templates()
    vocabulary = sorted({term for _, terms in [*templates, *long_templates] for term in terms})
    files = files.drop("license", "license_score", "license_origin", "license_path")

    known = F.array_intersect(_terms(F.coalesce(F.col(text), F.lit(""))), F.lit(vocabulary))
    found = dict(files.select(F.explode(F.array_append(known, "")).alias("term")).groupBy("term").count().collect())
    n_files = found.get("", 0)  # the empty term stands in every file
    weight = {term: math.log((1 + n_files) / (1 + found.get(term, 0))) + 1 for term in vocabulary}
    unknown = math.log((1 + n_files) / 2) + 1 if n_files else 1.0
    short = {term: weight[term] for _, terms in templates for term in terms}

    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    candidates = F.filter(lines, lambda line: line.rlike(_needed(templates, short, similarity)))
    scores = F.transform(candidates, lambda line: _best(line, templates, short, unknown))
    own = stage(
        files.select(
            *(name for name in files.columns if name != text),
            F.array_max(F.transform(F.filter(scores, lambda x: x["score"] >= similarity), lambda x: F.struct((x["license"] != "proprietary").alias("open"), x.alias("found")))).alias("_line"),
            ((F.size(F.filter(lines, lambda line: line.rlike(TERM))) == 1) | F.coalesce(F.col(path).rlike(FILE_NAME), F.lit(False))).alias("_single"),
            F.monotonically_increasing_id().alias("_id"),
            F.when(F.col(text).rlike(MARKERS), _parts(F.col(text))).alias("_parts"),
            F.when(F.col(path).contains("/"), F.regexp_extract(path, r"(?s)^(.*)/", 1)).when(F.col(path).isNotNull(), "").alias("_directory"),
        ),
        "licences",
    )
    matches = _long_matches(own.where("_parts is not null").select("_id", "_parts"), long_templates, weight, unknown, similarity)
    own = own.drop("_parts").join(matches, "_id", "left")
    own = stage(
        own.withColumn("_own", F.coalesce("_long", "_line.found")).withColumn("_single", F.col("_single") | F.coalesce("_whole", F.lit(False))).drop("_id", "_long", "_whole", "_line"),
        "own-licences",
    )

    first = F.min_by(F.struct("_own.license", "_own.score", F.col(path).alias("path")), F.struct(-F.col("_own.score"), F.col(path)))
    declared = own.where("_single and _own is not null and _directory is not null").groupBy(F.col("_directory").alias("_above")).agg(first.alias("_given"))
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("name")))
    inherited = (
        own.where("_directory is not null")
        .select("_directory")
        .distinct()
        .select("_directory", F.explode(above).alias("_up"))
        .join(declared, F.col("_up.name") == F.col("_above"))
        .groupBy("_directory")
        .agg(F.max_by("_given", "_up.depth").alias("_given"))
    )
    has, given = F.col("_own").isNotNull(), F.col("_given").isNotNull()
    return own.join(inherited, "_directory", "left").select(
        *(name for name in own.columns if not name.startswith("_")),
        F.when(has, F.col("_own.license")).otherwise(F.col("_given.license")).alias("license"),
        F.when(has, F.col("_own.score")).otherwise(F.col("_given.score")).alias("license_score"),
        F.when(has, "header").when(given, "inherited").alias("license_origin"),
        F.when(has, F.col(path)).otherwise(F.col("_given.path")).alias("license_path"),
    )
