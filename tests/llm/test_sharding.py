"""Slots, shard maps and their edits."""

from __future__ import annotations

from eventpulse.llm import sharding as S
from tests.llm.helpers import ODD_ROWS, documents


def loads_of(shard_of, loads, shards):
    total = [0] * shards
    for slot, shard in enumerate(shard_of):
        total[shard] += loads.get(slot, 0)
    return total


def test_rebalancing_moves_few_slots_and_evens_out():
    loads = {s: 100 + s % 7 for s in range(400)}
    first = S.balanced_map(loads, 4, 400)
    assert max(loads_of(first, loads, 4)) - min(loads_of(first, loads, 4)) <= 106
    grown = S.rebalanced_map(first, loads, 5)
    total = loads_of(grown, loads, 5)
    assert max(total) - min(total) <= 106
    moved = [s for s in range(400) if grown[s] != first[s]]
    assert sum(grown[s] == 4 for s in moved) >= len(moved) - 2 and len(moved) <= 82
    shrunk = S.rebalanced_map(grown, loads, 4)
    assert set(shrunk) <= set(range(4))
    assert all(shrunk[s] == grown[s] for s in range(400) if grown[s] < 4 and loads[s] > 106)


def test_every_row_gets_a_place_in_one_shard(spark, tmp_path):
    docs = documents(spark, ODD_ROWS + [(i, f"text {i}") for i in range(100, 160)])
    shard_of = S.balanced_map(S.slot_loads(docs, 64), 4, 64)
    S.store_map(spark, shard_of, str(tmp_path), 1)
    S.store_map(spark, S.rebalanced_map(shard_of, {}, 4), str(tmp_path), 2)
    sharded = S.assign_shards(docs, S.load_map(spark, str(tmp_path), 1), 64)
    rows = S.number_within_shards(sharded, ["doc_id"], "place").collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        assert sorted(r["place"] for r in rows if r["shard"] == shard) == list(
            range(sum(r["shard"] == shard for r in rows)))
    assert len({r["shard"] for r in rows if r["doc_id"] == 6}) == 1


def test_empty_table(spark, tmp_path):
    docs = documents(spark, [])
    S.store_map(spark, S.balanced_map(S.slot_loads(docs, 8), 2, 8), str(tmp_path), 1)
    assert S.assign_shards(docs, S.load_map(spark, str(tmp_path), 1), 8).count() == 0
