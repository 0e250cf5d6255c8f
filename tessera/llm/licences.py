"""Find the licence of every file in a tree of files.

In texts that speak of licences, every run of words is compared with the licence
templates of its length by the cosine of their TF-IDF vectors, so it doesn't matter
how a notice is wrapped or commented. An SPDX tag names its licence itself. Files
without a notice of their own take the licence of the nearest directory above them
that has a licence file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import reduce
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.report import staged

#: Licences by the names that notices give them: SPDX identifier, name.
NAMES = (
    ("AGPL-3.0", "AGPLv3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("GPL-2.0", "GPLv2"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "GPLv3"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("ISC", "the ISC License"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "LGPLv3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
)
#: What stands before the name of a licence.
PHRASES = ("Licensed under", "Released under", "under the terms of")
#: Other notices and the first words of licence texts: SPDX identifier, text.
TEXTS = (
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
TEMPLATES = (*((key, f"{phrase} {name}") for key, name in NAMES for phrase in PHRASES), *TEXTS)
#: Least cosine at which a run of words counts as the notice of a template.
LEAST_COSINE = 0.6
#: Texts without any of these hold no notice and are passed over; every template has one.
CUES = ("licens", "licenc", "gpl", "cc by", "cc0", "permission", "redistribution", "unencumbered")
#: A word; version numbers are one word.
WORD = r"[a-z0-9]+(?:\.[0-9]+)*"
#: A tag and the identifiers in it.
TAG = r"(?i:SPDX-License-Identifier:)\s*(\(*[A-Za-z0-9.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[A-Za-z0-9.+-]+\)*)*)"
#: Names of files whose licence holds for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


class Notices:
    """The templates as weighted vectors: a word that the text holds weighs more the
    fewer templates have it, and most where none has it."""

    def __init__(self, templates: Sequence[tuple[str, str]], least_cosine: float):
        words = [re.findall(WORD, text.lower()) for _, text in templates]
        rarity = lambda n: (log((1 + len(words)) / (1 + n)) + 1) ** 2
        #: squared weight of each word, and of all others
        self.squares = {w: rarity(sum(w in t for t in words)) for t in words for w in t}
        self.other, self.least = rarity(0), least_cosine
        #: the templates of each cue: number of words, distinct words, length of the vector
        self.by_cue: dict[str, list[dict]] = {}
        for (licence, _), text in zip(templates, words):
            distinct = sorted(set(text), key=lambda w: (-self.squares[w], w))
            total = rest = sum(self.squares[w] for w in distinct)
            # words that share less than the squared cosine of a vector can't reach the cosine,
            # so every notice holds at least one of the others
            for word in distinct:
                if rest < least_cosine ** 2 * total:
                    break
                self.by_cue.setdefault(word, []).append(
                    {"licence": licence, "size": len(text), "words": distinct, "norm": sqrt(total)})
                rest -= self.squares[word]

    def closest(self, text: Column) -> Column:
        """Struct (far, licence) of the closest notice in `text`, far being the
        negative cosine; null without one. Ties go to the first identifier."""
        cues = F.lit(list(self.by_cue))
        # constants, which Spark reads from their text once while it plans
        constant = lambda value, schema: F.from_json(F.lit(json.dumps(value)), schema)
        templates = constant(self.by_cue, "map<string, array<struct<licence: string, size: int, words: array<string>, norm: double>>>")
        squares = constant(self.squares, "map<string, double>")
        length = lambda words: F.aggregate(words, F.lit(0.0), lambda sum, w: sum + F.coalesce(squares[w], F.lit(self.other)))

        def compared(words: Column, template: Column, start: Column) -> Column:
            return _let(F.array_distinct(F.slice(words, start, template["size"])), lambda run: F.struct(
                (-F.round(length(F.array_intersect(run, template["words"])) / (template["norm"] * F.sqrt(length(run))), 9)).alias("far"),
                template["licence"].alias("licence")))

        def around(words: Column, at: Column) -> Column:
            """All runs that hold the cue at this place, with each of its templates."""
            return F.flatten(F.transform(templates[F.get(words, at)], lambda t: F.transform(
                F.sequence(F.greatest(at + 2 - t["size"], F.lit(1)), at + 1), lambda start: compared(words, t, start))))

        def best(words: Column) -> Column:
            places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*self.by_cue), i)), lambda i: i.isNotNull())
            nearest = F.array_min(F.transform(places, lambda at: F.array_min(around(words, at))))
            return F.when(F.arrays_overlap(words, cues), nearest)

        found = _let(F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"), F.lit(1)), best)
        return _let(found, lambda x: F.when(x["far"] <= -self.least, x))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def speaks_of_licences(text: Column) -> Column:
    """Whether one of the CUES is in `text`, in capitals or not."""
    return reduce(Column.__or__, [F.lower(text).contains(cue) for cue in CUES])


def own_licence(text: Column, templates: Sequence[tuple[str, str]] = TEMPLATES, least_cosine: float = LEAST_COSINE) -> Column:
    """Struct (far, licence) of the notice in `text`: its SPDX tag, else the closest
    template with its negative cosine; null without one."""
    tag = F.regexp_extract(text, TAG, 1)
    return F.when(~speaks_of_licences(text), None).when(tag != "", F.struct(F.lit(-1.0).alias("far"), tag.alias("licence"))).otherwise(
        Notices(templates, least_cosine).closest(text))


def scan(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The licence of every row of `files` (path, text): path, licence, cosine of
    its own notice, and found_in (the file itself, the directory it inherits
    from, or null where none has a licence).

    A file with several notices has the closest; so does a directory with several
    licence files. Null texts have no notice; a null path inherits nothing.
    Repeated rows are answered one by one; an empty table gives an empty result."""
    parts = F.split("path", "/")
    rows = files.select("path", F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/").alias("folder"),
                        own_licence(F.col("text"), templates, least_cosine).alias("own"))
    # the texts are read once; what follows needs paths and notices only
    rows = staged(rows, work_path(files.sparkSession, "licence-notices"))
    folders = (rows.filter(F.col("own").isNotNull() & F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
               .groupBy(F.col("folder").alias("above")).agg(F.min("own")["licence"].alias("inherited")))

    # each directory once, with all directories above it
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    nearest = (rows.filter("folder is not null").select("folder").distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(folders, "above")
               .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("near")))
    return rows.join(nearest, "folder", "left").select(
        "path", F.coalesce("own.licence", "near.inherited").alias("licence"), (-F.col("own.far")).alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("found_in"))
