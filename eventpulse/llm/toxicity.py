"""Toxicity scores by gradient-boosted trees over dense features of a text.

The features are rates, not words: how dense lexicon terms are, how often one stands near
a second person, capitals, punctuation and disguised spellings. The lexicon holds words and
word beginnings that mark toxic texts among labelled ones, with their log odds. An isotonic
curve turns the trees' output into a probability.

Labelled rows fall into three parts by a hash: one gives the lexicon, one the trees, one
the curve, so no part judges itself. At most ``max_documents`` labelled rows are used.

A null text counts as empty and gets a score like any other. If the labelled rows lack one
of the two classes, every score is the share of toxic rows (0 without rows).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import content_key, stored
from eventpulse.llm.words import find_words, part_by_part, word_hashes

MAX_DOCUMENTS = 20_000
STEMS = (4, 5, 6)  # lengths of word beginnings that may be lexicon terms
MIN_TOXIC = 5  # toxic texts that a lexicon term must occur in
MIN_ODDS = 3.0  # least log odds of a term
NEAR = 5  # words between a term and a second person that count as near

# Second-person pronouns of English, French, German, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine "
    "euch euer usted ustedes tú ti vosotros vuestro voi vostro você vocês seu".split())
# Characters that stand in for letters in disguised spellings.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
OUTER = ".,;:!?\"'()[]{}<>«»“”„‘’…*_~-"
DISGUISED = re.compile(r"[^\W\d_]+[\d@$!|*._-]+[^\W\d_]+")
FEATURES = ("terms", "term_rate", "strongest", "disguised_terms", "disguised_rate", "near_second_person",
            "second_person_rate", "capital_rate", "exclamation_rate", "punctuation_rate", "length")


def word_terms(word: str) -> list[str]:
    """What the lexicon may know a word by: itself and, marked with ``*``, its beginnings."""
    word = word.lower().strip(OUTER)
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)] if word else []


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            for term in {t for w in set((text or "").split()) for t in word_terms(w)}:
                counts.setdefault(term, [0, 0])[toxic] += 1
        clean, toxic = zip(*counts.values()) if counts else ((), ())
        yield pa.record_batch({"term": pa.array(list(counts), pa.string()),
                               "clean": pa.array(clean, pa.int64()), "bad": pa.array(toxic, pa.int64())})


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms of ``text`` whose presence marks ``toxic`` rows, with their log odds."""
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = F.log((F.col("bad") + 0.5) / totals.get(1, 1)) - F.log((F.col("clean") + 0.5) / totals.get(0, 1))
    rows = (
        labelled.select("text", "toxic").mapInArrow(_term_counts, "term string, clean long, bad long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
        .where((F.col("bad") >= MIN_TOXIC) & (odds >= MIN_ODDS)).select("term", odds.alias("odds")))
    return {r["term"]: r["odds"] for r in rows.collect()}


def text_features(texts: pa.Array, lexicon: dict[str, float], known: dict[str, tuple]) -> np.ndarray:
    """One row of ``FEATURES`` for each text. ``known`` keeps the findings on words seen before."""
    words = find_words(texts)
    unique, first, place = np.unique(word_hashes(words, lower=False), return_index=True, return_inverse=True)
    data = words.data.tobytes()

    def describe(word: str) -> tuple[float, float, bool, bool, int]:
        weight = max((lexicon.get(t, 0.0) for t in word_terms(word)), default=0.0)
        plain = word.lower().strip(OUTER)
        hidden = bool(DISGUISED.search(plain))
        disguised = 0.0
        if hidden and not weight:
            spelled = re.sub(r"[\W\d_]", "", plain.translate(DISGUISES))
            disguised = max((lexicon.get(t, 0.0) for t in word_terms(spelled)), default=0.0)
        return (weight, disguised, plain in SECOND_PERSON, len(plain) > 2 and word.isupper(), hidden)

    if len(known) > 500_000:
        known.clear()
    table = np.zeros((len(unique), 5))
    for i, (a, b) in enumerate(zip(words.start[first].tolist(), words.end[first].tolist())):
        word = data[a:b]
        found = known.get(word)
        if found is None:
            found = known[word] = describe(word.decode("utf-8", "replace"))
        table[i] = found
    weight, disguised, second, capital, hidden = table[place].T if len(place) else np.zeros((5, 0))
    count, text = words.counts, words.text_of()
    per_text = lambda values: np.bincount(text, values, len(count))
    terms = np.flatnonzero((weight > 0) | (disguised > 0))
    persons = np.flatnonzero(second > 0)
    near = np.zeros(len(text))
    if len(terms) and len(persons):
        at = np.searchsorted(persons, terms)
        for side in (np.minimum(at, len(persons) - 1), np.maximum(at - 1, 0)):
            p = persons[side]
            near[terms] += (np.abs(p - terms) <= NEAR) & (text[p] == text[terms])
    strongest = np.zeros(len(count))
    np.maximum.at(strongest, text[terms], np.maximum(weight, disguised)[terms])
    byte_text = np.diff(words.text_at)
    in_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.text_at])
    mark = np.isin(words.data, np.frombuffer(b"!?", np.uint8))
    ascii_punctuation = (words.data > 32) & (words.data < 48) | (words.data > 57) & (words.data < 65)
    n = np.maximum(count, 1)
    return np.stack([
        per_text(weight > 0), per_text(weight > 0) / n, strongest, per_text(disguised > 0), per_text(hidden) / n,
        per_text(near > 0), per_text(second) / n, per_text(capital) / n, in_text(mark) / np.maximum(byte_text, 1),
        in_text(ascii_punctuation) / np.maximum(byte_text, 1), np.log1p(count)], axis=1)


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    share: float


def _with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded by max_documents
    known: dict[str, tuple] = {}

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        def rows_of(part: pa.Array) -> pa.Array:
            rows = text_features(part, shared.value, known)
            at = pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32())
            return pa.ListArray.from_arrays(at, pa.array(rows.ravel()))

        return part_by_part(rows_of, texts)

    return docs.withColumn("_features", array_to_vector(features("text")))


def _probability(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("_raw", vector_to_array("_probability")[1])


def fit(labelled: DataFrame, max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows without a label are left out."""
    rows = labelled.where("toxic in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    part = F.pmod(content_key("text"), F.lit(2**20))
    total = rows.count()
    rows = stored(rows.withColumn("part", part).where(part < max_documents / max(total, 1) * 2**20)
                  .withColumn("part", F.pmod(F.xxhash64("part"), F.lit(10))), "toxicity/labelled")
    seen = rows.agg(F.avg("toxic").alias("share"), F.count_distinct("part", "toxic").alias("n")).first()
    share = float(seen["share"] or 0.0)
    lexicon = learn_lexicon(rows.where("part < 5"))
    ready = stored(_with_features(rows.where("part >= 5"), lexicon).drop("text"), "toxicity/features")
    classes = ready.groupBy(F.col("part") < 8).agg(F.count_distinct("toxic").alias("n")).where("n = 2").count()
    if classes < 2:
        return ToxicityModel(lexicon, None, None, share)
    learner = GBTClassifier(
        featuresCol="_features", labelCol="toxic", predictionCol="_class", maxDepth=3, maxIter=20, seed=7)
    learner.setRawPredictionCol("_margin").setProbabilityCol("_probability")
    trees = learner.fit(ready.where("part < 8"))
    curve = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_calibrated").fit(
        _probability(trees, ready.where("part >= 8")).select("_raw", F.col("toxic").cast("double").alias("toxic")))
    return ToxicityModel(lexicon, trees, curve, share)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``toxicity``, the probability of being toxic.

    The curve is flat in places; a hundredth of the trees' own output keeps texts there
    in order.
    """
    if model.trees is None:
        return docs.withColumn("toxicity", F.lit(model.share))
    scored = model.curve.transform(_probability(model.trees, _with_features(docs, model.lexicon)))
    return scored.withColumn("toxicity", F.col("_calibrated") * 0.99 + F.col("_raw") * 0.01).select(
        *docs.columns, "toxicity")
