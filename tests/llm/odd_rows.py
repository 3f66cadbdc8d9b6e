"""Small documents made up for the tests, with nulls, empty and long texts, copies, and a column that clashes."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits long, hashes string"


def documents(spark, rows=None):
    """``rows`` of id and text, or a mix of every odd case."""
    rows = mixed_rows() if rows is None else rows
    langs = ("en", None, "en")
    full = [(i, t, langs[k % 3], "s1" if k % 2 else None, len(t or ""), 7, "x") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def mixed_rows():
    rng = random.Random(5)
    words = ["river", "stone", "über", "light", "漢字", "a", "the", "of", "🙂", "winter", "x9"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = text(40)
    rows = [(i, text(rng.randint(1, 60))) for i in range(30)]
    rows += [(30, None), (31, ""), (32, " \n\t "), (33, "word"), (34, text(6000)), (35, shared), (36, shared)]
    rows += [(37, "start " + shared + " end"), (38, shared.replace(" ", "\n  ")), (39, "The cat\x1csat down")]
    return rows
