"""Finding the licence of every file with DataFrame functions only.

Lines and runs of up to eight lines are compared with licence texts, file headers
and short notices by the cosine of their sparse TF-IDF vectors, so that wrapped
texts match as a whole.  SPDX tags name their licence themselves.  A file with
such a passage or tag has its own licence.  Other
files inherit that of the nearest directory above them that holds a licence
file (LICENSE, COPYING or NOTICE).

Each distinct passage is scored once.  Files are told apart by ``path``: rows with
the same path count as one file.  Null texts have no lines; a null path is one
file that inherits nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scigraph.session import cut_lineage

LEAST_SIMILARITY = 0.6
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying|notice)"
# Lines in a passage.  A text of any length up to eight lines fills more than half of one.
RUNS = (1, 2, 4, 8)
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"

# The licence of a tag, without the mark for later versions.
TAG = (r"(?i)SPDX-License-Identifier:[\s(]*([a-z0-9]+(?:[.-][a-z0-9]+)*?)(?:-only|-or-later|\+)?(?![a-z0-9]|[.-][a-z0-9])")
# Words of any text don't count.
COMMON = tuple("a all an and any are as at be by can do for if in into is it may not of on one only or so that the this to under was with you your".split())

_GPL_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

# The usual notices, file headers and opening paragraphs of common licences, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-2.0", _GPL_HEADER.format("General Public License", 2)),
    ("GPL-3.0", _GPL_HEADER.format("General Public License", 3)),
    ("LGPL-2.1", _GPL_HEADER.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", _GPL_HEADER.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GPL_HEADER.format("Affero General Public License", 3)),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
)


def _terms(text: Column) -> Column:
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)), lambda term: ~term.isin(*COMMON))


def _weighted(texts: DataFrame, key: str, idf: DataFrame, unseen: float) -> DataFrame:
    """Unit-length TF-IDF weights: (key, term, weight)."""
    counts = texts.select(key, F.explode(_terms(F.col(key))).alias("term")).groupBy(key, "term").count()
    raw = counts.join(idf, "term", "left").withColumn("weight", (F.log("count") + 1) * F.coalesce("idf", F.lit(unseen)))
    norm = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return raw.join(norm, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def telling_terms(notices: list[str], least: float = LEAST_SIMILARITY) -> list[str]:
    """Terms of which every passage that is close to a notice has at least one.

    The terms left out of a notice, short ones first as they are the most usual,
    are a single one or weigh less than ``least`` together: a passage that shares
    only these isn't close to it.
    """
    counts = [Counter(t for t in re.findall(TERM, notice.lower()) if t not in COMMON) for notice in notices]
    held = Counter(term for terms in counts for term in terms)
    telling = set()
    for terms in counts:
        weights = {t: ((1 + math.log(n)) * (math.log((len(notices) + 1) / (held[t] + 1)) + 1)) ** 2 for t, n in terms.items()}
        room, left_out = 0.999 * least ** 2 * sum(weights.values()), 0.0
        for term in sorted(weights, key=lambda t: (len(t), t)):
            if left_out and left_out + weights[term] > room:
                telling.add(term)
            else:
                left_out += weights[term]
    return sorted(telling)


def _passages(text: Column) -> Column:
    """Every run of lines; lines without letters and digits don't count."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line.rlike("[A-Za-z0-9]"))

    def runs(length):
        return F.transform(lines, lambda _, i: F.array_join(F.slice(lines, i + 1, F.lit(length)), " "))

    return F.array_distinct(F.concat(*[runs(n) for n in RUNS]))


def _can_match(line: Column, notices: list[str], least: float) -> Column:
    """False for passages with so many foreign terms that no notice can be close.

    Foreign terms weigh most.  A known term that occurs n times has at most 1.48 n
    times the squared weight of a foreign one, as (1 + ln n)^2 < 1.48 n.
    """
    known = sorted({term for notice in notices for term in re.findall(TERM, notice.lower())})
    own = F.size(F.filter(_terms(line), lambda term: term.isin(known)))
    foreign = F.size(F.array_distinct(F.filter(_terms(line), lambda term: ~term.isin(known))))
    return foreign <= own * (1.48 * (1 / least ** 2 - 1))


def match_lines(lines: DataFrame, templates: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(line, license, similarity) for every distinct line that is close to a template; ties go to the first name.

    One common term is not enough, whatever it weighs.
    """
    count = templates.count()
    idf = (templates.select("notice", F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term"))
           .groupBy("term").agg((F.log((F.lit(count) + 1.0) / (F.count("*") + 1.0)) + 1.0).alias("idf")))
    # A word that no template has says as much as the rarest of theirs.
    unseen = math.log((count + 1) / 2) + 1
    notices = _weighted(templates.select("notice").distinct(), "notice", idf, unseen).withColumnRenamed("weight", "own")
    scores = (_weighted(lines.select("line").distinct(), "line", idf, unseen).join(notices, "term")
              .groupBy("line", "notice").agg(F.sum(F.col("weight") * F.col("own")).alias("similarity"), F.count("*").alias("shared"))
              .where((F.col("similarity") >= least) & (F.col("shared") > 1)).drop("shared").join(templates, "notice"))
    best = F.min(F.struct((-F.round("similarity", 9)).alias("order"), "license"))
    return scores.groupBy("line").agg(best.alias("best")).select(
        "line", "best.license", (-F.col("best.order")).alias("similarity"))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Licence of every file: path, license, similarity, found_in.

    ``files`` has path (parts separated by slashes) and text; ``templates`` has
    license and notice.  ``found_in`` is the file itself or the directory whose
    licence it inherits; files without a licence have nulls.
    """
    if templates is None:
        templates = files.sparkSession.createDataFrame(list(TEMPLATES), "license string, notice string")
    notices = [r["notice"] for r in templates.select("notice").collect()]
    telling = rf"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, telling_terms(notices, least)))})(?![a-z])"
    lines = cut_lineage(files.where(F.col("text").rlike(telling)).select("path", F.explode(_passages(F.col("text"))).alias("line"))
                        .where(F.col("line").rlike(telling)).where(_can_match(F.col("line"), notices, least)))
    matched = cut_lineage(match_lines(lines, templates, least))
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "license"))
    tag = F.regexp_extract("text", TAG, 1)
    tagged = files.where(tag != "").select("path", tag.alias("license"), F.lit(1.0).alias("similarity"))
    own = cut_lineage(lines.join(matched, "line").select("path", "license", "similarity").unionByName(tagged).groupBy("path").agg(best.alias("own")))

    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    held = cut_lineage(own.where(F.element_at(parts, -1).rlike(LICENSE_FILE))
                       .groupBy(directory.alias("directory")).agg(F.min("own").alias("inherited")))
    paths = files.select("path").distinct().join(
        own.withColumnRenamed("path", "_own"), F.col("path").eqNullSafe(F.col("_own")), "left")
    open_paths = paths.where("own IS NULL AND path IS NOT NULL").select("path")
    above = open_paths.select("path", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.filter(parts, lambda _, i: i < n), "/"))).alias("depth", "directory"))
    nearest = (above.join(held, "directory").groupBy("path")
               .agg(F.max(F.struct("depth", "directory", "inherited")).alias("near")))
    result = paths.join(nearest.withColumnRenamed("path", "_near"), F.col("path").eqNullSafe(F.col("_near")), "left")
    found = F.coalesce("own", "near.inherited")
    return result.select("path", found["license"].alias("license"), (-found["order"]).alias("similarity"),
                         F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.directory")).alias("found_in"))
