"""Licences of files: TF-IDF cosine to templates, then inheritance along folders.

A file's own licence comes from its text: the passages that begin like a full
licence text or name a licence are compared, word for word as long as the
template, with that text or notice. Line breaks and comment marks do not
matter. An SPDX tag is taken as it is written. A licence file (``LICENSE``, ``COPYING`` and the like)
covers its folder: files without a notice take the licence of the nearest
folder above them that has one.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.common import bind, positions, stage

#: Common notices by SPDX identifier, as the licences or their stewards word them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
#: The header that the GNU licences ask for, by licence: work, name and version.
_GNU_HEADER = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License"
               " as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_GNU = (("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"), ("AGPL-3.0", "program", "Affero General", "3"),
        ("LGPL-2.0", "library", "Library General", "2"), ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"))
#: Other names of licences; those with a version are spelled out by ``license_names``.
_NAMES = {
    "MIT": ("MIT License", "MIT Licence", "MIT licensed", "License MIT", "Expat License"), "ISC": ("ISC License", "ISC Licence", "License ISC"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "CC0-1.0": ("CC0 1.0", "CC0"), "Unlicense": ("free and unencumbered software released into the public domain", "The Unlicense"),
}
_VERSIONED = (
    ("Apache-2.0", ("Apache License", "Apache Software License", "Apache"), "2.0"), ("Apache-2.0", ("Apache License", "Apache Software License", "Apache"), "2"),
    ("MPL-2.0", ("Mozilla Public License", "MPL"), "2.0"), ("MPL-1.1", ("Mozilla Public License", "MPL"), "1.1"),
    *((license, (f"GNU {name} Public License", license.split("-")[0]), version) for license, _, name, version in _GNU),
)
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Full texts in ``license_texts``, by the words they open with.
TEXTS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004", "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License Version 2, June 1991", "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991", "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1", "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "BSD-2-Clause": "Redistribution and use in source and binary forms", "BSD-3-Clause": "Redistribution and use in source and binary forms",
    "BSD-4-Clause": "Redistribution and use in source and binary forms", "ISC": "Permission to use, copy, modify",
    "MIT": "Permission is hereby granted, free of charge, to any person", "MIT-0": "Permission is hereby granted, free of charge, to any person",
}
#: What a text must mention to be searched at all.
NOTICE = r"(?i)licen[cs]e|copyright|permission|redistribut|public domain|creative commons|\bCC0|\bCC[ -]BY|GPL|\bGNU\b|\bMPL\b|\bBSD\b|\bApache\b"
#: The expression of an SPDX tag.
_SPDX_ID = r"\(*[A-Za-z0-9][\w.+-]*[\w+]\)*"
SPDX = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
#: Names of files whose licence covers their folder, with any extension.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([._-].*)?$"


def _plain(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def license_names() -> dict[str, str]:
    """The licence of every name that tells it, version included, in plain lower-case words."""
    names = {_plain(name): license for license, known in _NAMES.items() for name in known}
    for license, bases, version in _VERSIONED:
        for base in bases:
            for form in ("{0} version {1}", "{0} v. {1}", "{0} v{1}", "{0}v{1}", "{0} {1}", "version {1} of the {0}"):
                names[_plain(form.format(base, version))] = license
    for code, title in _CC.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names |= dict.fromkeys((_plain(f"CC {code} {version}"), _plain(f"{title} {version}")), f"CC-{code}-{version}")
    return names


def license_templates() -> list[tuple[str, str, str, bool]]:
    """``license, anchor, words, full``: a passage is compared where its ``anchor`` stands in a text."""
    names = license_names()
    found = [(license, name, f"licensed under the {name}", False) for name, license in names.items()]
    for license, notice in TEMPLATES:
        words = _plain(notice)
        inside = [name for name, named in names.items() if named == license and f" {name} " in f" {words} "]
        found.append((license, max(inside, key=len, default=" ".join(words.split()[:6])), words, False))
    found += [(license, _plain(f"version {version} of the License"), _plain(_GNU_HEADER.format(work, name, version)), False) for license, work, name, version in _GNU]
    folder = Path(__file__).with_name("license_texts")
    for license, opening in TEXTS.items():
        words = _plain((folder / f"{license}.txt").read_text(encoding="utf-8"))
        found.append((license, _plain(opening), words[words.index(_plain(opening)):], True))
    return found


def template_vectors(spark: SparkSession, templates: list[tuple[str, str, str, bool]]) -> tuple[DataFrame, DataFrame]:
    """``term, idf`` of all templates and their unit vectors ``term, template, weight``."""
    rows = spark.createDataFrame([(i, t[2]) for i, t in enumerate(templates)], "template int, words string")
    counts = rows.select("template", F.explode(F.split("words", " ")).alias("term")).groupBy("template", "term").count()
    idf = counts.groupBy("term").agg((F.log((1.0 + len(templates)) / (1 + F.count("*"))) + 1).alias("idf"))
    weighted = counts.join(idf, "term").withColumn("w", F.col("count") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return idf, weighted.join(norms, "template").select("term", "template", (F.col("w") / F.col("norm")).alias("weight"))


def _passages(texts: DataFrame, templates: list[tuple[str, str, str, bool]]) -> DataFrame:
    """``row, template, passage`` for every place in ``texts`` (``row, words``) where a template's anchor stands."""
    spark = texts.sparkSession
    anchors = spark.createDataFrame([(a,) for a in sorted({t[1] for t in templates})], "anchor string")
    places = [(i, anchor, len(f" {words} ".split(f" {anchor} ")[0].split()), len(words.split())) for i, (_, anchor, words, _) in enumerate(templates)]
    places = spark.createDataFrame(places, "template int, anchor string, before int, length int")
    named = texts.join(F.broadcast(anchors), F.expr("contains(words, concat(' ', anchor, ' '))")).join(F.broadcast(places), "anchor")

    def around(both: Column) -> Column:
        words, anchor = both["words"], both["anchor"]
        starts = F.filter(positions(0, F.size(words)), lambda i: (F.get(words, i) == anchor[0]) & (F.slice(words, i + 1, F.size(anchor)) == anchor))
        return F.transform(starts, lambda i: F.array_join(F.slice(
            words, F.greatest(i - F.col("before"), F.lit(0)) + 1, F.col("length") + F.least(i - F.col("before"), F.lit(0))), " "))

    both = F.struct(F.split(F.trim("words"), " ").alias("words"), F.split("anchor", " ").alias("anchor"))
    return named.select("row", "template", F.explode(F.array_distinct(bind(both, around))).alias("passage"))


def stated_licenses(texts: DataFrame, least_cosine: float = 0.6, least_text_cosine: float = 0.9) -> DataFrame:
    """``row, license, score, full`` for each passage of ``texts`` (``row, words``) near enough to its template.

    ``words`` are plain lower-case words with a space around each. Terms that
    no template uses count as the rarest. Full licence texts share most of
    their common words with any English text, so they must agree more closely.
    """
    spark, templates = texts.sparkSession, license_templates()
    idf, vectors = template_vectors(spark, templates)
    rarest = F.log(F.lit(1.0 + len(templates))) + 1
    passages = stage(_passages(texts, templates).withColumn("digest", F.md5("passage")), "license-passages")
    terms = passages.select("template", "digest", "passage").dropDuplicates(["template", "digest"]).select(
        "template", "digest", F.explode(F.split("passage", " ")).alias("term")).groupBy("template", "digest", "term").count()
    weighted = terms.join(F.broadcast(idf), "term", "left").join(F.broadcast(vectors), ["term", "template"], "left").withColumn(
        "w", F.col("count") * F.coalesce("idf", rarest))
    scores = weighted.groupBy("template", "digest").agg(
        F.round(F.sum(F.col("w") * F.coalesce("weight", F.lit(0.0))) / F.sqrt(F.sum(F.col("w") * F.col("w"))), 6).alias("score"))
    kinds = spark.createDataFrame([(i, t[0], t[3], len(t[2].split())) for i, t in enumerate(templates)], "template int, license string, full boolean, length int")
    near = scores.join(F.broadcast(kinds), "template").filter(F.col("score") >= F.when(F.col("full"), least_text_cosine).otherwise(least_cosine))
    return passages.select("row", "template", "digest").join(near, ["template", "digest"]).select("row", "license", "score", "full", "length")


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def inherited_licenses(folders: DataFrame, covered: DataFrame) -> DataFrame:
    """For each of ``folders`` (``folder``) the licence of the nearest folder in ``covered`` at or above it.

    ``covered`` has ``folder, license``. Returns ``folder, license,
    licensed_by``; the top folder is the empty string.
    """
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("ancestor")))
    up = folders.select("folder").distinct().select("folder", F.inline(above))
    found = up.join(covered.withColumnRenamed("folder", "ancestor"), "ancestor")
    nearest = found.groupBy("folder").agg(F.max_by(F.struct("license", "ancestor"), "depth").alias("nearest"))
    return nearest.select("folder", F.col("nearest.license").alias("license"), F.col("nearest.ancestor").alias("licensed_by"))


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of every file: ``id_col, path_col, license, score, basis, licensed_by``.

    ``basis`` is ``notice`` for a licence stated in the file, ``folder`` for
    one taken from the folder ``licensed_by``, else ``none``. The first SPDX
    tag decides (``score`` 1; GNU licences without ``-only`` or
    ``-or-later``), then the nearest full licence text, then the nearest
    notice of the whole text (``score`` is the cosine). A licence with
    several versions is told only where its version is named. Null texts state
    nothing; files without a path inherit nothing. Where a folder has several
    licence files the best match covers it, the first by name among equals.
    """
    text = F.when(F.col(text_col).rlike(NOTICE), F.col(text_col))
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    tag = F.regexp_replace(F.regexp_extract(text, SPDX, 1), r"(GPL-[\d.]+)(-only|-or-later|\+)", "$1")
    rows = stage(files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.monotonically_increasing_id().alias("row"),
                              F.when(tag != "", tag).alias("tag"), plain.alias("words")), "license-notices")
    stated = stated_licenses(rows.filter("tag IS NULL AND words IS NOT NULL").select("row", "words"))
    stated = stated.groupBy("row").agg(F.min(F.struct(
        (~F.col("full")).alias("part"), (-F.col("score")).alias("rank"), (-F.col("length")).alias("shortness"), F.col("license"))).alias("found"))
    tagged = F.struct(F.lit(False).alias("part"), F.lit(-1.0).alias("rank"), F.lit(0).alias("shortness"), F.col("tag").alias("license"))
    own = stage(rows.select("id", "path", "row", "tag").join(stated, "row", "left").select(
        "id", "path", _folder(F.col("path")).alias("folder"), F.when(F.col("tag").isNotNull(), tagged).otherwise(F.col("found")).alias("own")), "own-licenses")

    covering = own.filter(F.col("own").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE))
    covered = covering.groupBy("folder").agg(F.min("own").alias("own")).select("folder", F.col("own.license").alias("license"))
    taken = inherited_licenses(own.filter("own IS NULL AND folder IS NOT NULL"), covered)
    joined = own.join(taken, "folder", "left")
    stated_here = F.col("own").isNotNull()
    return joined.select(
        F.col("id").alias(id_col), F.col("path").alias(path_col),
        F.when(stated_here, F.col("own.license")).otherwise(F.col("license")).alias("license"),
        (-F.col("own.rank")).alias("score"),
        F.when(stated_here, "notice").when(F.col("license").isNotNull(), "folder").otherwise("none").alias("basis"),
        F.when(~stated_here, F.col("licensed_by")).alias("licensed_by"),
    )
