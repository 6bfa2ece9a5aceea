"""Word finding and hashing against regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpulse.llm import words as W

WORD = re.compile("[^\x20\x09-\x0D]+")
TEXT = st.one_of(st.none(), st.text(alphabet="aAbBéñ \t\n\x0b.\x85", max_size=40))


def lower(word: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), word)


@settings(deadline=None)
@given(st.lists(TEXT, max_size=8))
def test_words_shingles_and_hashes_match_plain_python(texts):
    found = W.find_words(pa.array(texts, pa.string()))
    want = [WORD.findall(t or "") for t in texts]
    assert found.counts.tolist() == [len(w) for w in want]
    flat = [lower(w) for ws in want for w in ws]
    hashes = W.word_hashes(found)
    assert len(set(flat)) == len(set(hashes.tolist())) == len(set(zip(flat, hashes.tolist())))
    values, at = W.shingles(found, hashes, 3)
    for i, ws in enumerate(want):
        ws = [lower(w) for w in ws]
        sets = {tuple(ws[j:j + 3]) for j in range(len(ws) - 2)} if len(ws) > 2 else {tuple(ws)} - {()}
        assert at[i + 1] - at[i] == len(sets)
        assert (np.diff(values[at[i]:at[i + 1]].astype(object)) > 0).all()


def test_hashes_do_not_depend_on_the_batch_or_block():
    texts = pa.array(["one two three", "", None, "TWO  one", "x" * 5000 + " three"])
    whole = W.find_words(texts)
    small = W.span_hashes(whole.data, whole.start, whole.end, block=4)
    assert (small == W.word_hashes(whole)).all()
    alone = W.word_hashes(W.find_words(texts.slice(3, 1)))
    assert alone.tolist() == [small[1], small[0]] == small[3:5].tolist()
