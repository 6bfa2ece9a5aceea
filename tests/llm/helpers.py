"""Small made-up document tables for the corpus tests."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, parts: int = 3):
    """``rows`` of (doc_id, text[, lang[, source]]); the rest is null."""
    full = [(*r, *[None] * (5 - len(r))) for r in rows]
    return spark.createDataFrame(full, DOCS).repartition(parts)


ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (None, "a text without an id"), (4, "word"), (5, "twice twice"),
    (6, "same row here"), (6, "same row here"), (7, "é" * 3000 + " " + "long " * 30000), (8, "\n\n one \n\n"),
    (9, "12 34 !!"), (10, "same row here"),
]
