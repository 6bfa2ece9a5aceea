"""Language identification by word frequencies, with character n-grams for unseen words.

A word the model knows scores by its log frequency in each language. An unseen word falls
back to its character n-grams: the longest length at which any of them is known gives the
score, as the mean log frequency of the known ones. A text's language is the one with the
highest sum over its words.

Words are runs of letters, in lower case. A text that is null or has no letter is ``und``
with score 0. Without labelled rows every text is ``und``. The model is fitted on at most
``max_documents`` labelled documents, chosen by a hash, which bounds its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import content_key
from eventpulse.llm.words import find_words, in_parts, part_by_part, span_hashes, word_hashes

UNKNOWN = "und"
LONGEST_GRAM = 5
MAX_DOCUMENTS = 20_000
MIN_COUNT = 3  # rarer words and n-grams count as unseen

NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[0x41:0x5B] = NOT_LETTERS[0x61:0x7B] = False


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    keys: list[np.ndarray]  # sorted hashes: of words, then of n-grams of 1, 2, ... characters
    logs: list[np.ndarray]  # for each key, the log frequency in each language


def _letters(texts: pa.Array):
    return find_words(pc.utf8_lower(texts), NOT_LETTERS)


def _grams(data: np.ndarray, start: np.ndarray, end: np.ndarray, n: int):
    """Hashes of all ``n``-character runs within the given words, and their word numbers."""
    char = np.flatnonzero((data & 0xC0) != 0x80)
    after = np.append(char[1:], len(data))
    first, last = np.searchsorted(char, start), np.searchsorted(char, end)
    count = np.maximum(last - first - n + 1, 0)
    word = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + first[word]
    return span_hashes(data, char[at], after[at + n - 1], lower=False), word


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and n-gram counts of the documents of each batch, by language."""
    for batch in in_parts(batches):
        langs = batch["lang"].dictionary_encode()
        words = _letters(batch["text"])
        hashes, text = word_hashes(words, lower=False), words.text_of()
        code = langs.indices.to_numpy()[text]
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            own = np.flatnonzero(code == i)
            key, first, times = np.unique(hashes[own], return_index=True, return_counts=True)
            order = np.argsort(first)
            first, times_by_place = own[first[order]], times[order]
            found = [(key, times)]
            for n in range(1, LONGEST_GRAM + 1):
                gram, word = _grams(words.data, words.start[first], words.end[first], n)
                key, place = np.unique(gram, return_inverse=True)
                found.append((key, np.bincount(place, times_by_place[word], len(key)).astype(np.int64)))
            for size, (key, times) in enumerate(found):
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(key), pa.string()),
                    "size": pa.array(np.full(len(key), size, np.int32)),
                    "key": pa.array(key.view(np.int64)), "n": pa.array(times)})


def fit(labelled: DataFrame, max_documents: int = MAX_DOCUMENTS, min_count: int = MIN_COUNT) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of labelled documents."""
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    total = rows.count()
    if total > max_documents:
        limit = int(max_documents / total * 2**20)
        rows = rows.where(F.pmod(content_key("text"), F.lit(2**20)) < limit)
    counts = (
        rows.mapInArrow(_counts, "lang string, size int, key long, n long")
        .groupBy("lang", "size", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        .toArrow()
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    lang = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    size, n = counts["size"].to_numpy(), counts["n"].to_numpy()
    key = counts["key"].to_numpy().view(np.uint64)
    keys, logs = [], []
    for s in range(LONGEST_GRAM + 1):
        own = size == s
        found, place = np.unique(key[own], return_inverse=True)
        table = np.full((len(found), len(languages)), 0.5)
        table[place, lang[own]] += n[own]
        keys.append(found)
        logs.append(np.log(table / table.sum(axis=0)).astype(np.float32))
    shares = np.bincount(lang[size == 0], n[size == 0], len(languages)) + 1.0
    return LanguageModel(languages, np.log(shares / shares.sum()), keys, logs)


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def score_texts(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share among the languages' likelihoods."""
    words = _letters(texts)
    unique, first, place = np.unique(word_hashes(words, lower=False), return_index=True, return_inverse=True)
    score = np.zeros((len(unique), len(model.languages)))
    at, known = _look_up(model.keys[0], unique)
    score[known] = model.logs[0][at[known]]
    open_ = np.flatnonzero(~known)
    open_ = open_[np.argsort(first[open_])]
    for n in range(LONGEST_GRAM, 0, -1):
        gram, word = _grams(words.data, words.start[first[open_]], words.end[first[open_]], n)
        at, known = _look_up(model.keys[n], gram)
        word, at = word[known], at[known]
        seen = np.bincount(word, minlength=len(open_))
        for k in range(len(model.languages)):
            total = np.bincount(word, model.logs[n][at, k], len(open_))
            score[open_, k] = np.where(seen > 0, total / np.maximum(seen, 1), 0)
        open_ = open_[seen == 0]
    count, text = words.counts, words.text_of()
    total = np.stack([np.bincount(text, score[place, k], len(count)) for k in range(len(model.languages))], axis=1)
    total = (total + model.prior) / np.sqrt(np.maximum(count, 1))[:, None]
    share = np.exp(total - total.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    best = share.argmax(axis=1)
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist())]
    return names, np.where(lettered, share.max(axis=1), 0.0)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column of structs ``(lang, score)`` for the texts of ``docs``."""
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by max_documents

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        def scored(part: pa.Array) -> pa.Array:
            names, score = score_texts(shared.value, part)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

        return part_by_part(scored, texts)

    return language(F.col(text))
