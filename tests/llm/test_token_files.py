"""Round trips of token files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpulse.llm import token_files as T
from tests.llm.helpers import ODD_ROWS, documents


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=50))
def test_coding_round_trip(ranks):
    control, data = T.encode(np.array(ranks, np.uint32))
    assert T.decode(control, data, len(ranks)).tolist() == ranks


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [r for r in ODD_ROWS if r[0]] + [(30, "wide　 space \x85\n x  "), (31, " <|endoftext|> it's\t\t12  ")]
    T.write_tokens(documents(spark, rows), path, str(tmp_path / "files"))
    got = sorted(T.read_tokens(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    start = 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, T.END]
        assert (r["doc_id"], r["start"], r["ids"]) == (doc_id, start, ids)
        start += len(ids)
