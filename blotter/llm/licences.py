"""Find licence notices in texts with MinHash over overlapping windows.

A notice is a small part of a text, so a text as a whole doesn't resemble it.
Windows a little longer than the notice do. Each window and each notice has a
band of one minimum for each of BANDS orders of the shingles; a window that holds
MATCH of a notice's shingles shares a minimum with it with a chance above
0.99999. The shingles of the pairs found are then compared exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

SHINGLE = 5
BANDS = 24
MATCH = 0.75

#: Public licence notices, as projects and pages print them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "MIT": "Released under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _guards(words: list[str]) -> set[str]:
    """Words of which every match of a notice holds at least one.

    A match lacks at most 1 - MATCH of the shingles, so it can't lack all the
    shingles that hold one of these words, which are more. Long words come first.
    """
    shingles = [set(words[k : k + SHINGLE]) for k in range(len(words) - SHINGLE + 1)]
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(bool(s & chosen) for s in shingles) > (1 - MATCH) * len(shingles):
            break
        chosen.add(word)
    return chosen


def _shingles(words: Column) -> Column:
    """Distinct hashes of the runs of SHINGLE words."""
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)
    return F.when(F.size(words) >= SHINGLE, F.array_distinct(F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, SHINGLE)))))


def _minima(shingles: Column) -> Column:
    """(band, minimum) under each order; an order flips fixed bits of the hashes."""
    flips = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.struct(band.alias("band"), F.xxhash64(F.lit("order"), band).alias("flip")))
    return F.transform(flips, lambda f: F.struct(f["band"].alias("band"), F.array_min(F.transform(shingles, lambda h: h.bitwiseXOR(f["flip"]))).alias("least")))


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Notices of at least SHINGLE words in the column text of docs.

    Returns doc_id, notice, containment (the largest share of the notice's
    shingles in one window) and first_word, where the first matching window starts. A text
    without notices, an empty one and a null one have no row; rows that share
    an id share their findings.
    """
    spark = docs.sparkSession
    sized: dict[int, list[str]] = {}
    for name, text in notices.items():
        if len(words := _words(text)) < SHINGLE:
            raise ValueError(f"{name} has fewer than {SHINGLE} words")
        sized.setdefault(len(words), []).append(name)
    guards = sorted(set().union(*(_guards(_words(text)) for text in notices.values())))
    # The notices are an argument, so their table is as small as that and goes to every task.
    templates = spark.createDataFrame([(name, _words(text), len(_words(text))) for name, text in notices.items()], "notice string, words array<string>, length int")
    templates = templates.select("notice", "length", _shingles(F.col("words")).alias("wanted")).withColumn("minimum", F.explode(_minima(F.col("wanted"))))

    lowered = docs.select("doc_id", F.lower(F.col("text").cast("string")).alias("text"))
    likely = lowered.filter(F.greatest(*(F.contains("text", F.lit(word)) for word in guards), F.lit(False)))
    worded = likely.select("doc_id", F.regexp_extract_all("text", F.lit("[a-z0-9]+"), F.lit(0)).alias("words"))

    lengths = F.array(*(F.lit(length) for length in sorted(sized)))
    at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*guards), i)), lambda i: i.isNotNull())
    length, step = F.col("length"), F.floor(F.col("length") / 2).cast("int")

    def starts(word: Column) -> Column:
        """Starts of the windows that may hold a notice with the word at this place."""
        first, last = F.greatest(F.floor((word - length) / step), F.lit(0)).cast("int"), F.floor(word / step).cast("int")
        return F.transform(F.sequence(first, last), lambda k: k * step)

    near = F.array_distinct(F.flatten(F.transform(at, starts)))
    windows = worded.withColumn("length", F.explode(lengths)).withColumn("first_word", F.explode(near))
    held = F.slice("words", F.col("first_word") + 1, length + step)
    windows = windows.select("doc_id", "length", "first_word", _shingles(held).alias("held")).filter("held is not null")

    pairs = windows.withColumn("minimum", F.explode(_minima(F.col("held")))).join(F.broadcast(templates), ["length", "minimum"])
    share = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
    found = pairs.select("doc_id", "notice", "first_word", share.alias("containment")).filter(F.col("containment") >= MATCH)
    return found.groupBy("doc_id", "notice").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(read_table(spark, root, "documents"))
