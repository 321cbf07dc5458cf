"""Pages are read a few at a time, and leave nothing behind in memory."""

import gc

import pyarrow as pa

from shelfspark.operators import extract as E
from shelfspark.operators.html_tree import Node, read_slots
from shelfspark.profile import SHOP_PROFILE

PAGE = '<title>Shop</title><h1 itemprop="name">Plank {}</h1><ul><li><a href="/p/{}">next</a></ul>'


def batch(n):
    return pa.RecordBatch.from_pydict({"id": range(n), "html": [None if i == 7 else PAGE.format(i, i) for i in range(n)]})


def test_large_batches_are_read_in_parts():
    n = 5 * E.PAGES_AT_ONCE + 3
    parts = list(E.read_batches([batch(n), batch(0)], SHOP_PROFILE))
    assert max(p.num_rows for p in parts) == E.PAGES_AT_ONCE
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["id"] for r in rows] == list(range(n))
    assert [r["slots"] and r["slots"]["heading"] for r in rows] == [None if i == 7 else f"Plank {i}" for i in range(n)]


def test_only_some_slots():
    whole, some = (next(E.read_batches([batch(1)], SHOP_PROFILE, only)).to_pylist()[0]["slots"] for only in (None, ("links", "title")))
    assert some == {k: v if k in ("links", "title") else None for k, v in whole.items()}


def test_trees_are_freed_without_a_search_for_cycles():
    gc.collect()
    gc.disable()
    try:
        read_slots(PAGE, SHOP_PROFILE)
        assert not any(isinstance(o, Node) and o.tag == "h1" for o in gc.get_objects())
    finally:
        gc.enable()
