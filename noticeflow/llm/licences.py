"""Recognise software and content licences by their sentences."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.sources.tables import read_table

# Sentences of licences and licence notices: a name, and the words that it begins with.
SENTENCES = {
    "apache-2-notice": "Licensed under the Apache License, Version 2.0",
    "apache-2-comply": "You may not use this file except in compliance with the License",
    "apache-2-copy": "You may obtain a copy of the License at",
    "apache-2-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed",
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": 'The Software is provided "as is", without warranty of any kind',
    "mit-liability": "In no event shall the authors or copyright holders be liable",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "Neither the name of",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-2-notice": "This work is licensed under the GNU General Public License, version 2",
    "gpl-3-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "gpl-2-terms": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "agpl-3-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-4-notice": "Licensed under CC BY 4.0",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-4-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "cc0-notice": "CC0 1.0 Universal",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "lgpl-2.1-terms": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    "lgpl-3-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "epl-2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "bsl-1-notice": "Distributed under the Boost Software License, Version 1.0",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose",
    "all-rights-reserved": "All rights reserved",
}
# Sequences of sentences that make up a licence.  Where several begin at the same sentence, the first one listed holds.
RULES = [
    ("Apache-2.0", ["apache-2-notice", "apache-2-comply", "apache-2-copy", "apache-2-basis"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("MIT", ["mit-notice", "mit-grant", "mit-condition", "mit-warranty", "mit-liability"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty", "mit-liability"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("GPL-2.0", ["gpl-2-notice"]),
    ("GPL-3.0-or-later", ["gpl-3-terms"]),
    ("GPL-2.0-or-later", ["gpl-2-terms"]),
    ("AGPL-3.0-or-later", ["agpl-3-terms"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-work"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("Unlicense", ["unlicense-grant"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-terms"]),
    ("LGPL-3.0-or-later", ["lgpl-3-terms"]),
    ("EPL-2.0", ["epl-2-notice"]),
    ("BSL-1.0", ["bsl-1-notice"]),
    ("Zlib", ["zlib-warranty", "zlib-grant"]),
    ("all-rights-reserved", ["all-rights-reserved"]),
]
# Source files often only name their licence, each by its identifier.
for _licence in sorted({licence for licence, _ in RULES} - {"all-rights-reserved"}):
    SENTENCES[f"spdx-{_licence}"] = f"SPDX-License-Identifier: {_licence}"
    RULES.append((_licence, [f"spdx-{_licence}"]))


def normalised_words(text: str) -> str:
    """Words in lower case between single spaces, as :func:`_normalised` makes them in Spark."""
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def either(phrases: list[list[str]]) -> str:
    """A pattern for the longest of several phrases, as a tree of their words, so that each word of a text is looked at once."""
    by_word: dict[str, list[list[str]]] = {}
    for phrase in filter(None, phrases):
        by_word.setdefault(phrase[0], []).append(phrase[1:])
    branches = []
    for word, rests in sorted(by_word.items()):
        longer = [rest for rest in rests if rest]
        more = f"(?: {either(longer)})" if longer else ""
        branches.append(f"{word}(?![a-z0-9]){more}{'?' if longer and len(longer) < len(rests) else ''}")
    return f"(?:{'|'.join(branches)})"


_KNOWN = {normalised_words(sentence): name for name, sentence in SENTENCES.items()}
_ANY_SENTENCE = either([words.split() for words in _KNOWN])


def _sentence_names(text: Column) -> Column:
    """The names of all known sentences in a text, in order.

    A line break is no sign of a sentence's end, as licences are often wrapped or commented out, so a sentence may begin at any word.
    """
    names = F.create_map(*[F.lit(x) for pair in _KNOWN.items() for x in pair])
    found = F.regexp_extract_all(_normalised(text), F.lit(f"(?<![a-z0-9]){_ANY_SENTENCE}"), F.lit(0))
    return F.transform(found, lambda words: F.element_at(names, words))


def recognise_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with the licences that each text states: ``licences``, ``licence_sentences``, ``unmatched_sentences``.

    The parts of a text that begin with the words of a known licence sentence
    (:data:`SENTENCES`) are replaced by its name, whatever their case, spacing,
    punctuation, line breaks and comment signs.  The sequence of names is then
    read from left to right against :data:`RULES`: each match is a licence, listed as
    often as it is stated.  Other text between the sentences of a licence doesn't matter.
    ``all-rights-reserved`` can stand beside a licence, as copyright lines of licensed files often say so too.

    ``licence_sentences`` are all names in order, ``unmatched_sentences`` those that belong to no
    complete licence.  All three are empty where there is nothing to find, null texts included.
    Columns of ``docs`` that already have these names are replaced.

    Repeated rows and very long texts are read like all others.  Every document is handled where it is read, by built-in functions only.
    """
    added = ("licences", "licence_sentences", "unmatched_sentences")
    none = F.array().cast("array<string>")
    hint = F.col("text").rlike("(?i)license|permission|redistribut|software|liable|neither|reserved|copyright|cc0")  # a word of every known sentence
    names = _sentence_names(F.col("text"))
    licence = {"".join(f"{name};" for name in rule): licence for licence, rule in RULES}
    rules = "(?<![^;])(" + "|".join("".join(f"{re.escape(name)};" for name in rule) for _, rule in RULES) + ")"
    named = docs.drop(*added).withColumn("licence_sentences", F.when(F.coalesce(hint, F.lit(False)), names).otherwise(none))
    sequence = F.concat(F.array_join("licence_sentences", ";"), F.lit(";"))
    by_rule = F.create_map(*[F.lit(x) for pair in licence.items() for x in pair])
    return named.withColumns({
        "licences": F.transform(F.regexp_extract_all(sequence, F.lit(rules), F.lit(1)), lambda x: F.element_at(by_rule, x)),
        "unmatched_sentences": F.filter(F.split(F.regexp_replace(sequence, rules, ""), ";"), lambda x: x != ""),
    })


def run_licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in every document of ``documents``."""
    return recognise_licences(read_table(spark, folder, "documents", ["doc_id", "text"])).select(
        "doc_id", F.array_distinct("licences").alias("licences"), F.size("licences").cast("long").alias("n_statements"),
        "licence_sentences", "unmatched_sentences")
