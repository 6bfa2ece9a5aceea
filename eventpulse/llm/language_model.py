"""Scores of texts under a word trigram model, by a weighted backoff automaton.

The automaton has a state for every pair of words seen in training, for every word, and for
the start of a text. A word seen after the state's words has an arc with its smoothed log
probability. For other words the state's failure arc leads to that of the last word alone,
and from there to the root, which knows every word, at the cost of a backoff weight each.
One walk over a text, left to right, carries the state along and adds the weights up. All
texts of a block walk in step.

Smoothing: p(w | g h) = (c(g h w) + STRENGTH p(w | h)) / (c(g h) + STRENGTH), p(w | h) likewise
from p(w), and p(w) = (c(w) - d) / N with d the share of words seen once among all distinct ones. What d takes away is the chance
of an unknown word. Each text ends with an end token.

The model grows with the corpus, so no task holds it. Texts form blocks; each block sends its
distinct n-grams to be counted with those of the others, gets the totals of just these back,
and builds the part of the automaton that its texts can reach.

A null text counts as empty: its only token is the end. Rows equal in id and text fall into
one block. Without training texts every token is unknown, with probability 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import buckets_for, content_key, stored
from eventpulse.llm.words import STEP, U64, find_words, mix, word_hashes

STRENGTH = 300.0
BLOCK_BYTES = 8 << 20  # text per block
START, END = U64(0x5354415254), U64(0x454E44)  # hashes of the two marks around a text
PLACES = 47  # bits of an n-gram's hash that travel; the bits above them choose the counting task


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by ``END``, and the texts' offsets."""
    words = find_words(texts)
    return np.insert(word_hashes(words), words.first[1:], END), words.first + np.arange(len(words.first))


def _ngrams(tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the pair and the triple that end with each token; the first pair of a text
    begins with ``START``. Then the places of the tokens that end a triple: all but the first."""
    with np.errstate(over="ignore"):
        before = np.concatenate([[START], tokens[:-1]])
        before[at[:-1]] = START
        pairs = mix(before * STEP + tokens)
        triples = mix(np.concatenate([[START], pairs[:-1]]) * STEP + tokens + START)
    later = np.ones(len(tokens), bool)
    later[at[:-1]] = False
    return pairs, triples, np.flatnonzero(later)


def _distinct(tokens: np.ndarray, at: np.ndarray):
    """For words, pairs and triples: distinct hashes, their first places, and each one's number."""
    pairs, triples, later = _ngrams(tokens, at)
    return [np.unique(keys, return_index=True, return_inverse=True) for keys in (tokens, pairs, triples[later])]


def _short(counts: np.ndarray) -> bytes:
    """Counts in one byte each; those of 255 and more follow in eight."""
    large = counts[counts >= 255].astype("<u8")
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + large.tobytes()


def _long(data: bytes, count: int) -> np.ndarray:
    out = np.frombuffer(data, np.uint8, count).astype(np.int64)
    out[out == 255] = np.frombuffer(data, "<u8", offset=count)
    return out


def _packed(keys: np.ndarray, bits: int) -> bytes:
    """``PLACES`` bits of each sorted hash: the low 32 as they are, the others, which rise
    slowly, as the places of set bits (Elias-Fano coding)."""
    kept = keys << U64(bits) >> U64(64 - PLACES)
    marks = np.zeros(len(keys) + (1 << PLACES - 32), bool)
    marks[(kept >> U64(32)).astype(np.int64) + np.arange(len(keys))] = True
    return (kept & U64(0xFFFFFFFF)).astype("<u4").tobytes() + np.packbits(marks).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    low = np.frombuffer(data, "<u4", count).astype(U64)
    marks = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=4 * count)))
    return (marks - np.arange(count)).astype(U64) << U64(32) | low


_COUNTS = "size int, range int, block long, sent long, keys binary, counts binary"
_TOTALS = "size int, range int, block long, sent long, totals binary, types long, tokens long, once long"


def _count(bits: int):
    edges = np.arange(1, 1 << bits, dtype=U64) << U64(64 - bits) if bits else np.zeros(0, U64)

    def run(table: pa.Table) -> pa.Table:
        tokens, at = _tokens(table["text"])
        learn = np.repeat(table["learn"].to_numpy(), np.diff(at)).astype(float)
        later = np.delete(learn, at[:-1])  # a text's first token ends no triple
        rows = []
        for size, (keys, _, place) in enumerate(_distinct(tokens, at), 1):
            counts = np.bincount(place, later if size == 3 else learn, len(keys)).astype(np.int64)
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            rows += [{"size": size, "range": r, "block": table["block"][0].as_py(), "sent": b - a, "keys": _packed(keys[a:b], bits),
                      "counts": _short(counts[a:b])} for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.Table.from_pylist(rows, pa.schema([
            ("size", pa.int32()), ("range", pa.int32()), ("block", pa.int64()), ("sent", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return run


def _total(table: pa.Table) -> pa.Table:
    """Totals of every block's n-grams in the order the block sent them."""
    sent = table["sent"].to_pylist()
    keys = [_unpacked(k, n) for k, n in zip(table["keys"].to_pylist(), sent)]
    counts = np.concatenate([_long(c, n) for c, n in zip(table["counts"].to_pylist(), sent)])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, len(known)).astype(np.int64)
    parts = np.split(total[place], np.cumsum(sent)[:-1])
    first = np.arange(len(keys)) == 0  # the range's own figures stand in one row
    figures = [int((total > 0).sum()), int(total.sum()), int((total == 1).sum())]
    return pa.table({
        "size": table["size"], "range": table["range"], "block": table["block"],
        "sent": table["sent"], "totals": pa.array([_short(p) for p in parts], pa.binary()),
        **{name: pa.array(np.where(first, n, 0)) for name, n in zip(("types", "tokens", "once"), figures)}})


@dataclass
class Automaton:
    """States with weighted arcs. State 0 is the root, 1 the start of a text, ``2 + w`` follows
    word ``w``, and the states after those follow two words.

    ``arcs`` are sorted numbers ``state * words + word``, with their weights and the states
    they lead to. Where a state has no arc for a word, its failure arc is taken, at its own
    weight, and the next state tries. The root has an arc for every word, to its state.
    """

    arcs: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    fallback: np.ndarray
    root: np.ndarray

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and the weights on the way there."""
        weight, after = np.zeros(len(state)), word + 2
        searching = np.arange(len(state))
        while len(searching):
            at_root = state[searching] == 0
            weight[searching[at_root]] += self.root[word[searching[at_root]]]
            searching = searching[~at_root]
            if not len(self.arcs):
                hit = np.zeros(len(searching), bool)
            else:
                arc = state[searching] * len(self.root) + word[searching]
                found = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
                hit = self.arcs[found] == arc
                weight[searching[hit]] += self.weights[found[hit]]
                after[searching[hit]] = self.targets[found[hit]]
            searching = searching[~hit]
            weight[searching] += self.failure[state[searching]]
            state[searching] = self.fallback[state[searching]]
        return after, weight


def walk(tokens: np.ndarray, at: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Sum of weights along each text; texts walk in step, the longest the furthest."""
    length = np.diff(at)
    order = np.argsort(-length, kind="stable")
    first, length = at[:-1][order], length[order]
    state, score = np.ones(len(order), np.int64), np.zeros(len(order))
    active = len(order)
    for step in range(int(length[0]) if len(length) else 0):
        while length[active - 1] <= step:
            active -= 1
        state[:active], weight = automaton.step(state[:active].copy(), tokens[first[:active] + step])
        score[:active] += weight
    out = np.empty(len(order))
    out[order] = score
    return out


def _build(distinct: list, at: np.ndarray, counts: list[np.ndarray], chance: np.ndarray, texts: int,
           strength: float) -> Automaton:
    """The part of the automaton that a block's texts can reach, from the whole corpus's counts."""
    (_, _, word), (_, pair_at, pair), (_, triple_at, _) = distinct
    words = len(chance)
    later = np.delete(np.arange(len(word)), at[:-1])
    # Pairs: from the state of one word (or the start) to that of two.
    state = np.concatenate([[1], word[:-1] + 2])
    state[at[:-1]] = 1
    context = np.concatenate([[0, texts], counts[0]]).astype(float)
    h, w = state[pair_at], word[pair_at]
    pair_chance = (counts[1] + strength * chance[w]) / (context[h] + strength)
    seen = np.flatnonzero(counts[1] > 0)
    # Triples: from the state of a pair to that of the pair one word on.
    known = np.flatnonzero(counts[2] > 0)
    end = later[triple_at[known]]
    before, after = pair[end - 1], pair[end]
    triple_chance = (counts[2][known] + strength * pair_chance[after]) / (counts[1][before] + strength)
    arcs = np.concatenate([h[seen] * words + w[seen], (2 + words + before) * words + word[end]])
    order = np.argsort(arcs)
    ways_out = np.log10(strength / (np.concatenate([context, counts[1]]) + strength))
    fallback = np.concatenate([np.zeros(2 + words, np.int64), 2 + w])
    return Automaton(
        arcs[order], np.log10(np.concatenate([pair_chance[seen], triple_chance]))[order],
        (2 + words + np.concatenate([seen, after]))[order], ways_out, fallback, np.log10(chance))


def _score(tokens_seen: int, types: int, once: int, texts: int, strength: float):
    def run(docs: pa.Table, totals: pa.Table) -> pa.Table:
        tokens, at = _tokens(docs["text"])
        distinct = _distinct(tokens, at)
        totals = totals.sort_by([("size", "ascending"), ("range", "ascending")])
        count = np.concatenate([_long(t, n) for t, n in zip(totals["totals"].to_pylist(), totals["sent"].to_pylist())])
        counts = np.split(count, np.cumsum([len(keys) for keys, _, _ in distinct])[:-1])
        off = min(once / types, 0.9) if types else 0.0
        chance = np.where(counts[0] > 0, counts[0] - off, off * types) / tokens_seen if types else np.ones(len(counts[0]))
        word = distinct[0][2]
        score = walk(word, at, _build(distinct, at, counts, chance, texts, strength))
        base = np.log10((counts[0][word] + 1) / (tokens_seen + types + 1))
        sums = lambda values: np.add.reduceat(values, at[:-1])
        return pa.table({
            "doc_id": docs["doc_id"], "learn": docs["learn"], "n_tokens": pa.array(np.diff(at)),
            "n_known": pa.array(sums((counts[0][word] > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(at) - 1, tokens_seen)),
            "base_score": pa.array(sums(base)), "score": pa.array(score)})
    return run


def score_documents(docs: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Score ``doc_id, text`` rows under a model of those with ``learn`` set.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score``; the base
    score is that of single words with one added to each count.
    """
    figures = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if("learn").alias("texts")).first()
    blocks = buckets_for(figures["bytes"], BLOCK_BYTES)
    bits = min(max(blocks // 4, 0).bit_length(), 64 - PLACES)
    placed = docs.select(
        "doc_id", "text", "learn", F.pmod(content_key("doc_id", "text"), F.lit(blocks)).alias("block"))
    counts = placed.groupBy("block").applyInArrow(_count(bits), _COUNTS)
    totals = stored(counts.groupBy("size", "range").applyInArrow(_total, _TOTALS), "language_model/totals")
    model = totals.where("size = 1").agg(F.sum("types"), F.sum("tokens"), F.sum("once")).first()
    run = _score(model[1] or 0, model[0] or 0, model[2] or 0, figures["texts"], strength)
    return placed.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        run, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
