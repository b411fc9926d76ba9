"""License scan: MinHash bands of text windows retrieve templates, containment verifies them.

Windows overlap by half and are twice as long as the longest template of their
size class, so every notice lies within one.  There at least a fifth of the
window's shingles are the template's, if the notice is near enough to count;
with ``BANDS`` bands of one row each, the two then share a band with a
probability over 1 - (1 - 0.19) ** 48 = 0.99995.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import documents, stored

SHINGLE = 5  # words
BANDS = 48
LEAST = 0.8  # share of a template's shingles that has to be in a window
PUNCTUATION = ".,;:!?\"'()[]<>|*#$%&"

# Notices as their licenses or publishers word them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
)


def shingle_hashes(text: Column) -> Column:
    """Hashes of the runs of ``SHINGLE`` words, in lower case without punctuation; none for shorter texts."""
    words = F.filter(F.split(F.translate(F.lower(text), PUNCTUATION, ""), r"\s+"), lambda w: w != "")

    def hashes(own: Column) -> Column:
        last = F.size(own) - SHINGLE + 1
        starts = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(SHINGLE)]))

    # As the parameter of a lambda the words are split only once for each text.
    return F.get(F.transform(F.array(words), hashes), F.lit(0))


def band(hashes: Column, number: Column | int) -> Column:
    """The MinHash of one band."""
    return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(number) if isinstance(number, int) else number)))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``(doc_id, license, first_word, containment)`` for each license a document gives notice of.

    ``first_word`` counts from 0 and is where the best match has its first
    shared shingle.  Documents without a notice, and NULL and shorter texts,
    have no row; rows with equal ids count as one document.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, notice string")
    known = known.select("template", "license", F.array_distinct(shingle_hashes(F.col("notice"))).alias("own"))
    # Size class: the next power of two.
    known = known.where(F.size("own") > 0).withColumn("length", F.pow(F.lit(2), F.ceil(F.log2(F.size("own")))).cast("int"))
    banded = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    banded = stored(banded.withColumn("minimum", band(F.col("own"), F.col("band"))), "license_templates")
    # A window shares a band with a template only if it holds the shingle with the template's minimum.
    minima = banded.select("length", F.explode(F.filter("own", lambda h: F.xxhash64(h, "band") == F.col("minimum"))).alias("shingle"))
    minima = {r["length"]: r["shingles"] for r in minima.groupBy("length").agg(F.collect_set("shingle").alias("shingles")).collect()}
    every = sorted({s for shingles in minima.values() for s in shingles})

    hashed = docs.select("doc_id", shingle_hashes(F.col("text")).alias("hashes"))
    hashed = hashed.where(F.exists("hashes", lambda h: h.isin(every)))
    hashed = stored(hashed, "license_documents")
    found = []
    for length, shingles in minima.items():
        at = F.transform("hashes", lambda h, i: F.when(h.isin(shingles), i))
        near = F.filter(at, lambda i: i.isNotNull())
        windows = F.array_distinct(F.flatten(F.transform(near, lambda i: F.array(F.floor(i / length), F.greatest(F.floor(i / length) - 1, F.lit(0))))))
        cut = hashed.select("doc_id", "hashes", F.explode(windows).alias("window")).select(
            "doc_id", (F.col("window") * length).alias("start"), F.slice("hashes", (F.col("window") * length + 1).cast("int"), 2 * length).alias("part")
        )
        bands = cut.select("*", F.posexplode(F.array(*[band(F.col("part"), b) for b in range(BANDS)])).alias("band", "minimum"))
        met = bands.join(F.broadcast(banded.where(F.col("length") == length)), ["band", "minimum"]).dropDuplicates(["doc_id", "start", "template"])
        shared = F.size(F.array_intersect("own", "part")) / F.size("own")
        first = F.col("start") + F.array_position(F.transform("part", lambda h: F.array_contains("own", h)), True) - 1
        found.append(met.select("doc_id", "license", first.cast("long").alias("first_word"), shared.alias("containment")))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    best = matches.where(F.col("containment") >= LEAST).groupBy("doc_id", "license").agg(F.min(F.struct(-F.col("containment"), "first_word")).alias("best"))
    return best.select("doc_id", "license", "best.first_word", (-F.col("best.col1")).alias("containment"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(documents(spark, data_dir))
