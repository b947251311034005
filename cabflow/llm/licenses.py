"""Licence notices in texts, found by MinHash over windows and verified on word shingles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import documents, whole

# Common short notices and the opening clauses of longer licence texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

# Names of licences as they stand in a sentence, each found after every one of the usual beginnings.
BEGINNINGS = ("Licensed under", "Released under", "Distributed under", "Available under", "Published under", "The terms of")
NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "Apache-2.0": ("the Apache License 2.0", "the Apache 2.0 license", "Apache License, Version 2.0"),
    "BSD": ("the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License", "a BSD-style license"),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC0-1.0": ("CC0 1.0", "the CC0 license"),
    "ISC": ("the ISC License",),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "MIT": ("the MIT License", "the MIT licence", "an MIT license"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0"),
    "Unlicense": ("the Unlicense license",),
}
# Standard headers, and passages from the beginning of full licence texts. Those of one family differ in a word or two,
# so each is cut closely around what tells it from the others.
PASSAGES = {
    "AGPL": ("of the GNU Affero General Public License as published", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    "Apache-2.0": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "software distributed under the License is distributed on an AS IS BASIS",
    ),
    "BSD": (
        "Redistributions in binary form must reproduce the above copyright notice",
        "software is provided by the copyright holders and contributors as is",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International", "Creative Commons Attribution-Non Commercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International", "Licensed under CC BY-NC-ND 4.0"),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", "Licensed under CC BY-NC-SA 4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International", "Licensed under CC BY-ND 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International", "Creative Commons Attribution-Share Alike 4.0 International"),
    "CC0-1.0": (
        "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication",
        "has waived all copyright and related or neighboring rights to",
    ),
    "GPL": (
        "of the GNU General Public License as published", "licensed under the GNU General Public License",
        "received a copy of the GNU General Public License along with",
    ),
    "GPL-2.0": (
        "GNU General Public License version 2", "GNU General Public License v2.0", "under the GNU GPL v2", "of the GNU GPL v2",
        "licensed under the GPL v2", "released under the GPL v2", "distributed under the GPL v2",
    ),
    "GPL-3.0": (
        "GNU General Public License version 3", "GNU General Public License v3.0", "under the GNU GPL v3", "of the GNU GPL v3",
        "licensed under the GPL v3", "released under the GPL v3", "distributed under the GPL v3",
    ),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "LGPL": (
        "of the GNU Lesser General Public License as published", "of the GNU Library General Public License as published",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ),
    "MIT": (
        "The above copyright notice and this permission notice shall be included in all copies",
        "warranties of merchantability, fitness for a particular purpose and noninfringement",
    ),
    "MPL-2.0": ("Mozilla Public License Version 2.0 1. Definitions", "If a copy of the MPL was not distributed with this file"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}
# Identifiers of the lines that begin with SPDX-License-Identifier.
SPDX = {
    "AGPL": ("AGPL-3.0",), "Apache-2.0": ("Apache-2.0",), "BSD": ("BSD-2-Clause", "BSD-3-Clause"), "CC0-1.0": ("CC0-1.0",),
    "GPL-2.0": ("GPL-2.0",), "GPL-3.0": ("GPL-3.0",), "ISC": ("ISC",), "LGPL": ("LGPL-2.1", "LGPL-3.0"), "MIT": ("MIT",),
    "MPL-2.0": ("MPL-2.0",), "Unlicense": ("Unlicense",),
}

# Words here stand between ASCII punctuation, blanks and controls.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3
# Windows of 6 shingles start at every third one. The shortest notice has 3 shingles, half of the window
# that holds it, and shares one of 10 MinHash values with it in 999 of 1000 cases; a longer one nearly always.
# SPDX lines of one-word identifiers have only 2 shingles and are found in at least 98 of 100 cases.
WINDOW, STRIDE, BANDS = 6, 3, 10
CONTAINED = 0.8
SEEDS = [int(x) for x in np.random.default_rng(5).integers(1, 1 << 62, BANDS)]
# The index of notices is a literal in the plan, so it must stay small.
MOST_NOTICES = 5000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _upto(n: Column) -> Column:
    """0 to n - 1; nothing for n below 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def shingles(text: Column) -> Column:
    """Hashes of all runs of three words, in order."""
    words = F.array_remove(F.split(F.lower(whole(text)), BETWEEN_WORDS), "")
    run = lambda w: lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])
    return bound(words, lambda w: F.transform(_upto(F.size(w) - (SHINGLE_WORDS - 1)), run(w)))


def window_bands(hashes: Column, stride: int) -> Column:
    """For each window the least hash of its shingles under every seed."""
    count = F.ceil((F.size(hashes) - WINDOW) / stride).cast("int") + 1
    count = F.when(F.size(hashes) == 0, 0).otherwise(F.greatest(count, F.lit(1)))
    least = lambda part: lambda seed: F.array_min(F.transform(part, lambda s: F.xxhash64(s, seed)))
    seeds = F.array(*map(F.lit, SEEDS))
    return F.transform(
        _upto(count), lambda j: bound(F.slice(hashes, j * stride + 1, WINDOW), lambda part: F.transform(seeds, least(part)))
    )


def usual_notices() -> list[tuple[str, str]]:
    """Every licence with each of its wordings."""
    named = [(k, f"{begin} {name}") for k, names in NAMES.items() for name in names for begin in BEGINNINGS]
    lines = [(k, f"SPDX-License-Identifier: {name}") for k, names in SPDX.items() for name in names]
    return sorted({*NOTICES.items(), *named, *lines, *((k, text) for k, texts in PASSAGES.items() for text in texts)})


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``license``, its shingles, and a row for each of its windows and bands."""
    if not notices or len(notices) > MOST_NOTICES:
        raise ValueError(f"between 1 and {MOST_NOTICES} notices are needed")
    rows = F.array(*[F.struct(F.lit(k).alias("license"), F.lit(v).alias("notice")) for k, v in notices])
    table = spark.range(1).select(F.inline(rows)).select("license", shingles(F.col("notice")).alias("own"))
    return table.select("license", "own", F.posexplode(window_bands(F.col("own"), 1)).alias("own_start", "bands")).select(
        "license", "own", "own_start", F.explode("bands").alias("band")
    )


def best_of_family(matches: DataFrame) -> DataFrame:
    """Of matches that overlap in a text and belong to licences of one family, the best.

    Such licences differ in a word or two, so a notice of one mostly contains those of others. The one contained most fully is
    meant, and among equals the one with the longer, more precise name. A family shares the part of the name before the first hyphen.
    """
    place = Window.partitionBy("id", "family").orderBy("first_shingle", "end")
    reached = F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("first_shingle") >= reached).cast("int"), F.lit(0))
    chained = matches.withColumns({"family": F.substring_index("license", "-", 1), "end": F.col("first_shingle") + F.col("length")})
    chained = chained.withColumn("apart", apart).withColumn("chain", F.sum("apart").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    best = Window.partitionBy("id", "family", "chain").orderBy(
        F.col("contained").desc(), F.length("license").desc(), F.col("length").desc(), "license", "first_shingle"
    )
    return chained.withColumn("rank", F.row_number().over(best)).where("rank = 1")


def find_licenses(df: DataFrame, notices: dict[str, str] | None = None, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row for each text and licence whose notice it holds: id, ``license``, ``contained``, ``first_shingle``.

    A notice is found where at least four fifths of its three-word shingles stand together; case and punctuation
    do not count. Of licences of one family only the best match at a place is reported. ``first_shingle`` tells where the first such place begins, in words from 0. Null, empty and very short texts hold no
    notice. Rows that share an id are reported together. Without ``notices`` the usual wordings of common licences are looked for. An empty table gives an empty result.
    """
    index = notice_table(df.sparkSession, usual_notices() if notices is None else sorted(notices.items()))
    bands = F.array(*[F.lit(r.band) for r in index.select("band").distinct().orderBy("band").collect()])
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    meets = bound(shingles(F.col("text")), lambda h: F.arrays_overlap(F.flatten(window_bands(h, STRIDE)), bands))
    # Few texts share a band with a notice; only their windows become rows.
    windows = texts.where(meets).select("id", shingles(F.col("text")).alias("hashes"))
    windows = windows.select("id", "hashes", F.posexplode(window_bands(F.col("hashes"), STRIDE)).alias("window", "found"))
    windows = windows.where(F.arrays_overlap("found", bands)).select("id", "hashes", "window", F.explode("found").alias("band"))
    matched = windows.join(F.broadcast(index), "band")
    begin = F.greatest(F.col("window") * STRIDE - F.col("own_start") - WINDOW, F.lit(0))
    place = F.slice("hashes", begin + 1, F.size("own") + 2 * WINDOW)
    share = F.size(F.array_intersect(place, F.col("own"))) / F.size(F.array_distinct("own"))
    first = F.array_min(F.transform(F.array_intersect(place, F.col("own")), lambda s: F.array_position(place, s))) - 1 + begin
    found = matched.select("id", "license", share.alias("contained"), first.alias("first_shingle"), F.size("own").alias("length"))
    return (
        best_of_family(found.where(F.col("contained") >= CONTAINED).distinct())
        .groupBy("id", "license")
        .agg(F.max("contained").alias("contained"), F.min("first_shingle").alias("first_shingle"))
        .withColumnRenamed("id", id_col)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices that each document holds."""
    return find_licenses(documents(spark, data_dir))
