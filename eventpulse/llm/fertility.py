"""Quality rules from how a public tokenizer's vocabulary fits a text.

Text that a vocabulary fits badly breaks into many short tokens or raw bytes; text that
repeats itself uses few of them. Three measures show it: characters per token, the share of
byte-fallback tokens, and how evenly tokens are used (their entropy over its maximum).
Each language, or each script where the language is not known, has bands of its own, taken
from the spread of all its distinct texts of like length: the middle value and the distances to the
quartiles, ``REACH`` times over (about four standard deviations, however many of the texts
are junk, up to a quarter). A text outside a band is rejected.

Simple counts of words, symbols and repeats come from the same pass. A null or empty text
has no words and no tokens and passes the bands. Rows are independent, so repeated ones
get equal results. The vocabulary is a SentencePiece model with byte fallback.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.words import STEP, U64, Words, find_words, mix, part_by_part, run_hashes, span_hashes, word_hashes

MEASURES = ("chars_per_token", "byte_share", "evenness")
REACH = 6.0
SLACK = {"chars_per_token": 0.1, "byte_share": 0.05, "evenness": 0.03}  # least distance of a bound from the middle
GROUP = ("writing", "length_class")
MIN_GROUP = 30  # texts a group needs for bands of its own
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NEWLINE = np.arange(256) == 0x0A
TEXTS_AT_ONCE = 256  # texts tokenized at once, which bounds memory

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_bytes")
_MEASURED = ", ".join([*(f"{c} long" for c in COUNTS), "entropy double"])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs twice or more, and whether it occurred before."""
    _, first, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return times[place] > 1, first[place] != np.arange(len(keys))


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The hashes made distinct between texts."""
    with np.errstate(over="ignore"):
        return mix(hashes ^ (text.astype(U64) + U64(1)) * STEP)


def repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """Per text, the words within ``n``-word windows that occur twice or more in it."""
    text = words.text_of()
    runs = run_hashes(word_hashes(words, lower=False), n)
    at = np.flatnonzero(text[: len(runs)] == text[n - 1 :]) if len(runs) else np.zeros(0, np.int64)
    again, _ = _repeated(_in_text(runs[at], text[at]))
    covered = np.zeros(len(text), bool)
    for k in range(n):
        covered[at[again] + k] = True
    return np.bincount(text[covered], minlength=len(words.counts))


def repeated_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = find_words(texts, NEWLINE)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    start, end, text = lines.start[filled], lines.end[filled], lines.text_of()[filled]
    _, before = _repeated(_in_text(span_hashes(lines.data, start, end, lower=False), text))
    return np.bincount(text[before], minlength=len(words.counts))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = find_words(texts)
    sums = lambda flags, at: np.concatenate([[0], np.cumsum(flags)])[at]
    begins = (words.data & 0xC0) != 0x80
    text = words.text_of()
    chars = np.bincount(text, sums(begins, words.end) - sums(begins, words.start), len(words.counts))
    return {
        "n_words": words.counts, "word_chars": chars.astype(np.int64),
        "n_symbols": np.diff(sums(SYMBOLS[words.data], words.text_at)),
        "n_dup_lines": repeated_lines(texts, words), "n_repeat_words": repeated_words(words)}


def token_counts(pieces, is_byte: np.ndarray, texts: list[str | None]) -> dict[str, np.ndarray]:
    """Tokens, byte-fallback tokens and token entropy (bits) of each text."""
    out = np.zeros((len(texts), 3))
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        some = [t or "" for t in texts[i : i + TEXTS_AT_ONCE]]
        for j, ids in enumerate(pieces.encode(some, num_threads=1), i):
            if ids:
                ids = np.array(ids)
                times = np.unique(ids, return_counts=True)[1]
                share = times / len(ids)
                out[j] = len(ids), is_byte[ids].sum(), -(share * np.log2(share)).sum()
    return {"n_tokens": out[:, 0].astype(np.int64), "n_bytes": out[:, 1].astype(np.int64), "entropy": out[:, 2]}


def measure(vocabulary: str, text: str = "text") -> Column:
    """A column of structs with ``COUNTS``, ``entropy`` and ``text_key``, which copies share.
    ``vocabulary`` is the path of the model on every worker."""
    loaded = []

    @F.arrow_udf(_MEASURED)
    def measured(texts: pa.Array) -> pa.Array:
        if not loaded:
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
            loaded.extend([pieces, np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])])
        def counted(part: pa.Array) -> pa.Array:
            found = text_counts(part) | token_counts(*loaded, part.to_pylist())
            names = [*COUNTS, "entropy"]
            return pa.StructArray.from_arrays([pa.array(found[c]) for c in names], names)

        return part_by_part(counted, texts)

    return measured(F.col(text)).withField("text_key", F.xxhash64(text))


def script(text: str = "text") -> Column:
    """The script of the first letter: the group of texts whose language is not known."""
    letter = F.regexp_extract(F.col(text), r"(\p{L})", 1)
    found = F.lit("other")
    for name in ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Katakana", "Hangul"):
        found = F.when(letter.rlike(rf"\p{{Is{name}}}"), F.lit(name)).otherwise(found)
    return found


def fitness(measured: DataFrame) -> DataFrame:
    """Add the three ``MEASURES``, null for a text without tokens, and ``length_class``, half
    a power of two of the tokens."""
    some = F.col("n_tokens") > 0
    return measured.withColumns({
        "length_class": F.floor(2 * F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int"),
        "chars_per_token": F.when(some, F.col("word_chars") / F.col("n_tokens")),
        "byte_share": F.when(some, F.col("n_bytes") / F.col("n_tokens")),
        "evenness": F.when(F.col("n_tokens") > 1, F.col("entropy") / F.log2(F.col("n_tokens")))})


def bands(measured: DataFrame, by: tuple[str, ...] = GROUP, reach: float = REACH) -> DataFrame:
    """Bounds ``<measure>_low`` and ``<measure>_high`` of each group, from all its texts.
    Copies count once, so that a text repeated often doesn't narrow the bands to itself.

    Groups of fewer than ``MIN_GROUP`` texts get none, and so reject nothing.
    """
    points = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(m)
              for m in MEASURES]
    texts = measured.select(*by, "text_key", *MEASURES).dropDuplicates([*by, "text_key"])
    spread = texts.groupBy(*by).agg(F.count("*").alias("n"), *points).where(F.col("n") >= MIN_GROUP)
    bounds = []
    for m in MEASURES:
        low, middle, high = (F.col(m)[i] for i in range(3))
        bounds += [(middle - F.greatest(reach * (middle - low), F.lit(SLACK[m]))).alias(f"{m}_low"),
                   (middle + F.greatest(reach * (high - middle), F.lit(SLACK[m]))).alias(f"{m}_high")]
    return spread.select(*by, *bounds)


def judge(measured: DataFrame, limits: DataFrame, by: tuple[str, ...] = GROUP) -> DataFrame:
    """Add ``fits``: whether every measure lies within the bands of the text's group."""
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True))
    drop = [f"{m}_{side}" for m in MEASURES for side in ("low", "high")]
    return measured.join(limits, list(by), "left").withColumn("fits", inside).drop(*drop)
