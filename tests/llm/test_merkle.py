"""The Merkle manifest against a plain tree built in one process."""

from __future__ import annotations

import random

import pytest

from eventpulse.llm import merkle as M


def plain_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([M.digest("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    return levels


def plain_siblings(levels: list[list[str]], leaf: int) -> str:
    out = ""
    for level in levels[:-1]:
        first = leaf - leaf % 8
        out += "".join(n for i, n in enumerate(level[first : first + 8], first) if i != leaf)
        leaf //= 8
    return out


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 520])
def test_every_node_lies_where_its_position_says(leaves):
    names = [M.digest(str(i)) for i in range(leaves)]
    levels = plain_levels(names)
    log = M.completed(names, len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for k, level in enumerate(levels):
        assert [log[M.position(k, i, leaves, len(levels) - 1)] for i in range(len(level))] == level


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(5)
    rows = []
    for lang, n in ((None, 3), ("", 1), ("de", 300), ("é", 65), ("en", 8)):
        rows += [(lang, k, M.digest(f"{lang}{k}")) for k in rng.sample(range(10_000), n)]
    rows += [("de", None, M.digest("no key")), ("en", 7_000_000, M.digest("same")), ("en", 7_000_000, M.digest("same"))]
    rng.shuffle(rows)
    changed = {k for _, k, _ in rows if k and k % 5 == 0}
    df = spark.createDataFrame(
        [(t, k, d, M.digest("changed") if k in changed else d) for t, k, d in rows],
        "tree string, key long, digest string, claim string").repartition(5)
    manifest = M.write_manifest(df, run_levels=1)
    got = M.proofs(manifest).collect()

    trees = {}
    for lang in sorted({r[0] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[lang] = mine, plain_levels([r[2] for r in mine])
    top = plain_levels([levels[-1][0] for _, levels in trees.values()])
    want = []
    for at, (lang, (mine, levels)) in enumerate(trees.items()):
        for i, (_, key, leaf) in enumerate(mine):
            proof = M.digest(plain_siblings(levels, i) + plain_siblings(top, at))
            want.append(("" if lang is None else "=" + lang, key, leaf, proof, key not in changed))
    root = manifest.root().first()["root"]
    assert root == top[-1][0]
    found = [(r["tree"], r["key"], r["leaf"], r["proof"], r["folded"] == root) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    manifest = M.write_manifest(spark.createDataFrame([], "tree string, key long, digest string, claim string"))
    assert M.proofs(manifest).count() == 0 and manifest.root().count() == 0
