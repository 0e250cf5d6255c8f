"""Licence notices and their inheritance along paths."""

import re
from math import log, sqrt
from random import Random

from pyspark.sql import functions as F

from tessera.llm.licences import CUES, LEAST_COSINE, TEMPLATES, WORD, scan

SCHEMA = "path string, text string"
APACHE, MIT, GPL = ("Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
                    "This work is licensed under the GNU General Public License, version 3.")


def test_own_and_inherited_licences(spark):
    rows = [("LICENSE", MIT), ("a/x.py", "code"), ("a/b/COPYING.txt", "intro\n" + GPL), ("a/b/c/d/y.py", None), ("a/b/z.py", "# " + APACHE + "\ncode"),
            ("ab/w.py", "the driving licence of the author"), ("ab/w.py", "the driving licence of the author"), (None, "text")]
    got = {r.path: (r.licence, r.found_in) for r in scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"LICENSE": ("MIT", "LICENSE"), "a/x.py": ("MIT", ""), "a/b/COPYING.txt": ("GPL-3.0", "a/b/COPYING.txt"),
                   "a/b/c/d/y.py": ("GPL-3.0", "a/b"), "a/b/z.py": ("Apache-2.0", "a/b/z.py"), "ab/w.py": ("MIT", ""), None: (None, None)}


def test_counts_and_odd_tables(spark):
    rows = [("s/1", APACHE), ("s/1", APACHE), ("s/2", "")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("licence", F.lit(1))
    assert scan(df).count() == 3
    assert all(r.licence is None for r in scan(df.filter("text = ''")).collect())
    assert scan(df.limit(0)).count() == 0


def test_tags_headings_and_wrapped_notices(spark):
    texts = {
        "MIT": "// SPDX-License-Identifier: MIT\ncode", "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
        "MIT OR Zlib": "/* SPDX-License-Identifier: MIT OR Zlib */",
        "GPL-2.0": "  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nCopyright", "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n",
        "LGPL-3.0": "This file is licensed under the GNU Lesser General Public License, version 3.",
        "LGPL-2.1": "# under the terms of the GNU Lesser General Public\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License",
    }
    got = scan(spark.createDataFrame([(f"{i}/x", t) for i, t in enumerate(texts.values())], SCHEMA)).collect()
    assert [r.licence for r in sorted(got)] == list(texts)


def test_every_run_of_words_is_compared(spark):
    """The closest template equals that of a search over all runs of all texts."""
    rarity = lambda n: (log((1 + len(TEMPLATES)) / (1 + n)) + 1) ** 2
    cut = lambda text: re.findall(WORD, text.lower())
    known = [(licence, cut(text)) for licence, text in TEMPLATES]
    square = lambda words: sum(rarity(sum(w in t for _, t in known)) for w in set(words))

    def search(words: list[str]) -> tuple:
        runs = [(licence, t, words[i:i + len(t)]) for licence, t in known for i in range(len(words))]
        found = [(-round(square(set(t) & set(r)) / sqrt(square(t) * square(r)), 9), licence) for licence, t, r in runs]
        return min([x for x in found if x[0] <= -LEAST_COSINE], default=(None, None))

    # made-up notices: templates with words changed, dropped and wrapped
    assert all(any(cue in text.lower() for cue in CUES) for _, text in TEMPLATES)
    random, texts = Random(5), ["", "mit", "Released under GPLv3", "the licence to drive a car under the public license"]
    for _, text in [random.choice(TEMPLATES) for _ in range(40)]:
        words = [random.choice(["code", "the", w]) if random.random() < 0.25 else w for w in text.split()]
        texts.append("some code\n" + " ".join(words[random.randrange(2):]).replace(" ", "\n# ", 2) + " and more")
    got = {r.path: r for r in scan(spark.createDataFrame([(f"{i}/x", t) for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        far, licence = search(cut(text)) if any(cue in text.lower() for cue in CUES) else (None, None)
        assert got[f"{i}/x"].licence == licence, text
        assert licence is None or abs(got[f"{i}/x"].cosine + far) < 1e-6
    assert got["2/x"].licence == "GPL-3.0" and got["3/x"].licence is None


def test_long_texts_and_ties(spark):
    long = "word " * 200_000 + "\n" + "Released\nunder the\nMIT\nLicense " + "word " * 100
    rows = [("a/x", long), ("b/x", f"{MIT} {APACHE}"), ("c/LICENSE", MIT), ("c/NOTICE", APACHE), ("c/x", "code")]
    got = {r.path: r.licence for r in scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got["a/x"], got["b/x"], got["c/x"]) == ("MIT", "Apache-2.0", "Apache-2.0")
