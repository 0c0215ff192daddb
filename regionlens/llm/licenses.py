"""Search of whole texts for license notices.

Notices and texts are compared by shingles of five words.  Each band hashes a
notice's shingles anew and keeps the least.  A window of a text falls into a
notice's band if its own least shingle is the same, so only windows that hold
the notice's least shingle can.  Those are found in one pass over the text's
shingles, and each is then checked for the share of the notice that it holds.
With sixteen bands, a window with four fifths of a notice's shingles lacks all
of its least shingles with a chance below one in a billion, or, for a notice
of so few shingles that most are least in some band, never.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 16
# Notices travel inside the query.
MAX_NOTICES = 500

# Notices as licenses ask for them.  Those that differ only in a version or a
# word are cut short there, so that a text with one lacks a fifth of the other.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "MIT-licensed": "This project is licensed under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met",
    "BSD-style": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD": "with or without fee is hereby granted. The software is provided \"as is\" and the author disclaims all"
    " warranties",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors"
    " be held liable for any damages arising from the use of this software.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "BSL-1.0-permission": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy"
    " of the software and accompanying documentation covered by this license",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "WTFPL": "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and"
    " changing it is allowed as long as the name is changed.",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0 which is available at",
    "Perl": "you can redistribute it and/or modify it under the same terms as Perl itself",
    "GFDL-1.3": "under the terms of the GNU Free Documentation License, Version 1.3 or any later version",
    "GPL-2.0-only": "under the terms of the GNU General Public License version 2 as published by the Free Software"
    " Foundation",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
}
NOTICES |= {
    f"{name}-or-later": f"under the terms of the GNU {kind} as published by the Free Software Foundation; either version"
    f" {version} of the License"
    for name, kind, version in [
        ("GPL-2.0", "General Public License", "2"),
        ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.0", "Library General Public License", "2"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3"),
    ]
}
for _terms, _words in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES.setdefault(f"CC-{_terms}-4.0", f"Licensed under CC {_terms} 4.0.")
    NOTICES[f"CC-{_terms}-4.0-work"] = f"licensed under a Creative Commons {_words} 4.0 International License"
# Whole licenses; of the GPL 3.0 the preamble, since the AGPL has nearly the same terms.
NOTICES |= {
    f"{file.name.removesuffix('.txt')}-text": file.read_text("utf-8")
    for file in resources.files(__package__).joinpath("license_texts").iterdir()
}

# Comment marks are among them, since notices stand in source files.
_MARKS = ".,;:!?\"'()[]<>*#/\\%|-=+~{}"


def shingles(text: Column) -> Column:
    """Hashes of each five words in turn, without case, punctuation and comment marks."""
    space = " \t\n\x0b\f\r"
    plain = F.lower(F.translate(text, _MARKS, ""))
    plain = F.btrim(F.regexp_replace(plain, r"(?m)^[\x20\t]*(?:dnl|rem)(?=[\x20\t])", ""), F.lit(space))
    # The words are bound once; inside the inner function they would be split again for each shingle.
    words = F.array(F.split(plain, r"[\x20\x09-\x0D]+"))

    def hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - SHINGLE)
        found = F.transform(starts, lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(own) >= SHINGLE, found).otherwise(F.array().cast("array<bigint>"))

    return F.get(F.transform(words, hashes), 0)


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    share: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: the key and ``licenses``.

    ``licenses`` lists, by name, the notices of which some window holds
    ``share`` of the distinct shingles or more, each with that share and the
    number of the shingle (from 0) by which it was found.  A window reaches as
    far as the notice is long on both sides.  Null and short texts have none.
    """
    if len(notices) > MAX_NOTICES:
        raise ValueError(f"at most {MAX_NOTICES} notices")
    spark = docs.sparkSession
    listed = spark.createDataFrame(sorted(notices.items()), "name string, text string").withColumn("own", F.array_distinct(shingles(F.col("text"))))

    def least(band: int) -> Column:
        hashed = F.transform("own", lambda x: F.struct(F.xxhash64(x, F.lit(band)).alias("hash"), x.alias("shingle")))
        return F.array_min(hashed)["shingle"]

    known = listed.select("name", "own", F.array_distinct(F.array(*map(least, range(BANDS)))).alias("least")).collect()
    short = [row["name"] for row in known if not row["own"]]
    if short:
        raise ValueError(f"notices of fewer than {SHINGLE} words: {short}")

    def places(own: Column, near: Column, notice) -> Column:
        """The place with the largest share of a notice, as a struct, or null."""
        reach, all_ = len(notice["own"]), F.from_json(F.lit(json.dumps(notice["own"])), "array<bigint>")
        start = lambda i: F.greatest(i - reach + 2, F.lit(1))
        held = lambda i: F.size(F.array_intersect(F.slice(own, start(i), i + reach - start(i) + 1), all_)) / len(notice["own"])
        hits = F.filter(near, lambda hit: hit["shingle"].isin(notice["least"]))
        shares = F.transform(hits, lambda hit: F.struct(held(hit["at"]).alias("share"), (-hit["at"]).alias("back")))
        best = F.array_max(shares)
        return F.transform(
            F.filter(F.array(best), lambda b: b["share"] >= share),
            lambda b: F.struct(F.lit(notice["name"]).alias("license"), b["share"].alias("share"), (-b["back"]).alias("shingle")),
        )

    least_of_all = sorted({x for row in known for x in row["least"]})
    everywhere = F.from_json(F.lit(json.dumps(least_of_all)), "array<bigint>")
    none = F.array().cast("array<struct<license: string, share: double, shingle: int>>")

    def search(own: Column) -> Column:
        """All notices, from the shingles that are least in some notice."""
        marked = F.transform(own, lambda x, i: F.when(x.isin(least_of_all), F.struct(x.alias("shingle"), i.alias("at"))))
        near = F.array(F.filter(marked, lambda hit: hit.isNotNull()))
        return F.get(F.transform(near, lambda near: F.concat(*[places(own, near, row) for row in known])), 0)

    found = F.transform(
        F.array(shingles(docs[f"`{text}`"])),
        lambda own: F.when(F.arrays_overlap(own, everywhere), search(own)).otherwise(none),
    )
    return docs.select(docs[f"`{key}`"].alias(key), F.coalesce(F.get(found, 0), none).alias("licenses"))
