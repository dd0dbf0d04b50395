"""The prefix tree against a plain statement of it."""

import numpy as np
import pytest

from tests.llm.plain_prefixes import plain_tree
from vigil.llm import prefixes
from vigil.llm.prefixes import DoubleArray, prefix_tree


@pytest.mark.parametrize("range_turns", [200_000, 40, 3])
def test_tree_equals_plain_statement(spark, monkeypatch, range_turns):
    """Made-up conversations with common beginnings, in one range and cut into many."""
    monkeypatch.setattr(prefixes, "RANGE_TURNS", range_turns)
    rng = np.random.default_rng(8)
    known = {}
    for conv in range(150):
        start = known[int(rng.choice(list(known)))] if known and rng.random() < 0.8 else []
        known[conv * 3 - 40] = (start[:rng.integers(0, len(start) + 1)]
                                + [("user" if i % 2 else "", f"t{rng.integers(6)}ü") for i in range(rng.integers(0, 4))])
    known[900] = [("user", "x" * 5000)] * 60
    known[901] = known[900][:59]
    rows = [(c, None if i == 0 else i, r or None, t, 1) for c, turns in known.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "a", "b", 1)],
                                  "conv_id long, turn long, role string, text string, copies int")
    ids = spark.createDataFrame([(c,) for c in known], "conv_id long")
    got = prefix_tree(table.repartition(5), ids).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_tree(known)


def test_no_conversations_and_null_contents(spark):
    table = spark.createDataFrame([(1, 0, None, None), (2, 5, "", "")], "conv_id long, turn long, role string, text string")
    assert prefix_tree(table.limit(0)).count() == 0
    assert set(map(tuple, prefix_tree(table).collect())) == plain_tree({1: [("", "")], 2: [("", "")]})


def test_double_array_steps():
    rng = np.random.default_rng(2)
    rows = sorted({tuple(rng.integers(0, 30, rng.integers(0, 6)).tolist()) for _ in range(3000)})
    bounds = np.cumsum([0, *map(len, rows)])
    trie = DoubleArray(np.array([t for r in rows for t in r], np.int64), bounds)
    slots = {(): 0}
    for row in rows:
        for d, turn in enumerate(row):
            to = int(trie.step(np.array([slots[row[:d]]]), np.array([turn]))[0])
            assert to > 0 and slots.setdefault(row[:d + 1], to) == to
    assert len(set(slots.values())) == len(slots)
    assert (trie.step(np.zeros(3, np.int64), np.array([31, 500, 10**6])) == -1).all()
