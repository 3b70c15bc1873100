"""The licence of every file, from its own words or from a directory above it.

Licence files are read whole; of other files, the lines that speak of a
licence or of copyright. Their words become a sparse TF-IDF vector, which is
compared by cosine with statements of known licences: their usual notices and
their full texts, which lie in ``license_texts`` by SPDX identifier. A file that
declares nothing takes the licence of the licence file in the nearest
directory above it, found by joining directories with their ancestors.

All work is DataFrame functions. Words are counted per file before any join
with the statements, and inheritance is worked out once per directory.

Nulls: a null text declares nothing, and a null path counts as an empty one.
Rows with equal paths are one file whose texts are read together, so there is
one result per path. Texts are searched whole, whatever their length. Of equal
scores, the licence (or licence file) that comes first by name wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual notices of common licences, by SPDX identifier.
NOTICES = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use"
     " this file except in compliance with the License. You may obtain a copy of the License at"
     " http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be"
     " found in the LICENSE file"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International"
     " License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial"
     " 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this"
     " work under CC0 1.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under"
     " the terms of the GNU General Public License as published by the Free Software Foundation,"
     " either version 3 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
     " software and associated documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License,"
     " v. 2.0"),
]
# Close relatives are among them, so that a text is not taken for one that it resembles.
FULL_TEXTS = [(text.name.removesuffix(".txt"), text.read_text(encoding="utf-8"))
              for text in sorted(resources.files("acctlens.llm").joinpath("license_texts")
                                 .iterdir(), key=lambda text: text.name)]
STATEMENTS = NOTICES + FULL_TEXTS
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-][^/]*)?$"
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|permission is hereby|\bCC0\b"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)?"), F.lit(0))


def _directory(path: Column) -> Column:
    """Everything before the last slash; the top directory is empty."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _statement_weights(spark: SparkSession, statements: Sequence[tuple[str, str]]
                       ) -> tuple[DataFrame, Column]:
    """Unit TF-IDF vectors of the statements, and the rarity of a word in none of them."""
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(statements)],
                                 "statement int, license string, text string")
    words = (rows.select("statement", "license", F.explode(_words(F.col("text"))).alias("word"))
             .groupBy("statement", "license", "word").agg(F.count(F.lit(1)).alias("n")))
    rarity = words.groupBy("word").agg(
        F.log1p(F.lit(float(len(statements))) / F.count(F.lit(1))).alias("rarity"))
    words = words.join(rarity, "word").withColumn("weight", F.col("n") * F.col("rarity"))
    norms = words.groupBy("statement").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return (words.join(norms, "statement")
            .groupBy("word", "rarity").agg(F.collect_list(F.struct(
                "statement", "license", (F.col("weight") / F.col("norm")).alias("weight")))
                .alias("uses")), F.log1p(F.lit(float(len(statements)))))


def declared_licenses(files: DataFrame, statements: Sequence[tuple[str, str]] = STATEMENTS,
                      min_score: float = 0.6) -> DataFrame:
    """``path``, ``license`` and ``score`` of the files whose own words match a statement."""
    speaks = F.filter(F.split("text", "\n"), lambda line: line.rlike(SPEAKS_OF_LICENCE))
    is_licence_file = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    said = (files.where(F.col("text").rlike(SPEAKS_OF_LICENCE) | is_licence_file)
            .select("path", F.when(is_licence_file, F.col("text"))
                    .otherwise(F.concat_ws(" ", speaks)).alias("said")))
    words = (said.select("path", F.explode(_words(F.col("said"))).alias("word"))
             .groupBy("path", "word").agg(F.count(F.lit(1)).alias("n")))
    # The statements are a fixed list, so they fit beside any table.
    weights, unknown = _statement_weights(files.sparkSession, statements)
    weighed = (words.join(F.broadcast(weights), "word", "left")
               .withColumn("own", F.col("n") * F.coalesce("rarity", unknown)))
    norms = weighed.groupBy("path").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("norm"))
    products = (weighed.select("path", "own", F.explode("uses").alias("use"))
                .groupBy("path", "use.statement", "use.license")
                .agg(F.sum(F.col("own") * F.col("use.weight")).alias("product")))
    scores = (products.join(norms, "path")
              .withColumn("score", F.round(F.col("product") / F.col("norm"), 9))
              .where(F.col("score") >= min_score))
    best = F.min(F.struct((-F.col("score")).alias("order"), "license"))
    return (scores.groupBy("path").agg(best.alias("best"))
            .select("path", "best.license", (-F.col("best.order")).alias("score")))


def file_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text",
                  statements: Sequence[tuple[str, str]] = STATEMENTS,
                  min_score: float = 0.6) -> DataFrame:
    """The licence of every path.

    Columns: the path, ``license`` (null if none is found), ``score`` (cosine
    with the closest statement) and ``declared_in``, the path of the file that
    says so: the file itself or an ancestor directory's licence file.
    """
    files = files.select(F.coalesce(F.col(path_column), F.lit("")).alias("path"),
                         F.col(text_column).alias("text"))
    declared = declared_licenses(files, statements, min_score)
    at_directory = (declared.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
                    .groupBy(_directory(F.col("path")).alias("ancestor"))
                    .agg(F.min(F.struct((-F.col("score")).alias("order"), "path", "license"))
                         .alias("found")))
    paths = files.select("path").distinct().withColumn("directory", _directory(F.col("path")))
    steps = F.split("directory", "/")
    # The first 0, 1, 2, ... steps of a directory's path name its ancestors and itself.
    ancestors = (paths.select("directory").distinct()
                 .select("directory",
                         F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
                 .withColumn("ancestor",
                             F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/"))
                 .groupBy("directory", "ancestor").agg(F.max("depth").alias("depth")))
    inherited = (ancestors.join(at_directory, "ancestor")
                 .groupBy("directory").agg(F.max_by("found", "depth").alias("above")))
    own = declared.select("path", F.struct("score", "license").alias("own"))
    return (paths.join(own, "path", "left").join(inherited, "directory", "left")
            .select(F.col("path").alias(path_column),
                    F.coalesce("own.license", "above.license").alias("license"),
                    F.coalesce("own.score", -F.col("above.order")).alias("score"),
                    F.when(F.col("own").isNotNull(), F.col("path"))
                    .otherwise(F.col("above.path")).alias("declared_in")))
