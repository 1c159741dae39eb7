"""Licence notices in documents, by phrases and by an exact set-similarity join.

Phrases are found wherever their words stand next to each other. Notices are found by a
containment join: a text block (a paragraph, up to the next blank line) matches a notice
when it has at least ``CONTAINMENT`` of the notice's distinct words. The join misses no
match:

* A notice's words are ordered by how many blocks of the collection have them, rarest
  first. A matching block must share a word of the notice's *prefix*, the first
  ``n - needed + 1`` words; only those are joined.
* *Length*: a block needs as many of the notices' words as a match takes.
* *Position*: the words after the first shared one must suffice in both sets.
* What is left is verified on the whole sets.

All of it is Spark SQL. Blocks are cut down to the words that any notice has before
anything is shuffled, and the notices' side is a constant of a few rows.

Defined cases: a null or empty text has no words, no labels and a score of 0; repeated rows
are labelled alike; extra columns are not read.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkdex.llm.components import saved

CONTAINMENT = 0.9

# Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of common licence notices and short statements, with their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
               "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                  "modify, publish, use, compile, sell, or distribute this software"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANK_LINE = r"\n[ \t\r]*\n"


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand next to each other, from 0."""
    parts = phrase.split()

    def within(held: Column) -> Column:
        same = lambda i: reduce(lambda a, b: a & b, [F.get(held, i + k) == p for k, p in enumerate(parts)])
        return F.filter(F.sequence(F.lit(0), F.size(held) - 1), same)

    # As the argument of an outer function the words are split once, not once a place.
    return F.transform(F.array(words), within)[0]


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word and the phrases' ``names`` per document."""
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), NO_WORD, " "), F.lit(" "))
    # Exploding an array of one keeps Spark from working out the same text for each use.
    rows = docs.select("doc_id", F.explode(F.array(spaced)).alias("spaced"))
    words = F.split(F.trim("spaced"), " ")
    # Texts without a phrase, nearly all, are not walked word by word.
    found = [F.when(F.col("spaced").contains(f" {p} "), _places(words, p)).otherwise(F.array().cast("array<int>"))
             for p in phrases]
    n_words = F.when(F.trim("spaced") == "", 0).otherwise(F.size(words)).cast("long")
    rows = rows.select("doc_id", n_words.alias("n_words"), F.explode(F.array(F.array(*found))).alias("found"))
    places = F.flatten("found")
    names = F.array_compact(F.array(*[F.when(F.size(F.col("found")[i]) > 0, F.lit(label))
                                      for i, label in enumerate(phrases.values())]))
    return rows.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
                       F.array_min(places).cast("long").alias("first_word"),
                       F.array_max(places).cast("long").alias("last_word"), names.alias("names"))


def notice_matches(docs: DataFrame, notices: list[tuple[str, str]], containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, block, label, containment) for every block that holds enough of a notice."""
    sets = [(label, sorted(set(re.sub(NO_WORD, " ", text.lower()).split()))) for label, text in notices]
    vocabulary = F.array(*map(F.lit, sorted({w for _, words in sets for w in words})))
    blocks = docs.select("doc_id", F.posexplode(F.split("text", BLANK_LINE)).alias("block", "content"))
    known = F.array_intersect(F.split(F.regexp_replace(F.lower("content"), NO_WORD, " "), " "), vocabulary)
    least = min(-int(-len(words) * containment // 1) for _, words in sets)
    held = saved(blocks.select("doc_id", "block", F.explode(F.array(known)).alias("words")).filter(F.size("words") > 0),
                 "notice-words")

    frequency = held.select(F.explode("words").alias("word")).groupBy("word").count()
    # The notices with their words in global order, rarest first; at most a few hundred rows.
    literal = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("words"))
                        for i, (label, words) in enumerate(sets)])
    notice = docs.sparkSession.range(1).select(F.inline(literal))
    ranked = (notice.select("notice", "label", F.explode("words").alias("word")).join(frequency, "word", "left")
              .groupBy("notice", "label")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word"))).alias("ordered")))
    size = F.size("ordered")
    prefix = (ranked.select("notice", "label", F.col("ordered.word").alias("notice_words"), size.alias("size"),
                            F.ceil(size * containment).alias("needed"), F.posexplode("ordered").alias("at", "entry"))
              .filter(F.col("at") <= F.col("size") - F.col("needed"))
              .select("notice", "label", "notice_words", "size", "needed", "at", F.col("entry.word").alias("word")))

    long_enough = held.filter(F.size("words") >= least)
    pairs = long_enough.select("doc_id", "block", "words", F.explode("words").alias("word")).join(F.broadcast(prefix), "word")
    shared = F.size(F.array_intersect("words", "notice_words"))
    # Words of the notice before the first shared one are missing, so the rest must suffice.
    first = F.array_position(F.transform("notice_words", lambda w: F.array_contains("words", w)), True) - 1
    return (pairs.filter((F.size("words") >= F.col("needed")) & (F.col("size") - F.col("at") >= F.col("needed")))
            .filter(F.col("at") == first).filter(shared >= F.col("needed"))
            .select("doc_id", "block", "label", (shared / F.col("size")).alias("containment")))


def license_labels(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Phrases and labels of every document.

    ``score`` is 1 where a phrase names the licence, else the best containment of a notice,
    else 0.
    """
    matches = (notice_matches(docs, notices).groupBy("doc_id")
               .agg(F.collect_set("label").alias("more"), F.max("containment").alias("best")))
    joined = lambda names: F.concat_ws(",", F.array_sort(F.array_distinct(names)))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return phrase_places(docs, phrases).join(matches, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("names")).alias("base_labels"),
        joined(F.concat("names", more)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
