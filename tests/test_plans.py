"""Chunked plan helpers agree with plain Python, also when one group is huge."""

import random

import pytest

from bazaarflow.plans import identity
from bazaarflow.plans.identity import assign_dense_ids, previous_in_group, running_sum_by_group
from bazaarflow.plans.ranking import rank_within_all
from bazaarflow.sources.reader import Tables


@pytest.fixture(scope="module")
def rows():
    # Made-up rows: group 1 holds about a third of them, so it spans chunks.
    rnd = random.Random(5)
    out = []
    for i in range(6000):
        g = 1 if i % 3 == 0 else rnd.randint(2, 400)
        out.append((g, i, rnd.randint(-50, 50)))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "g long, pos long, v long")


def test_previous_in_group(frame, rows):
    got = {
        (r["g"], r["pos"]): r["prev"]
        for r in previous_in_group(frame, ["g"], ["pos"], "v", "prev", num_chunks=8).collect()
    }
    last = {}
    want = {}
    for g, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(g, pos)] = last.get(g)
        last[g] = v
    assert got == want


def test_running_sum_by_group(frame, rows):
    got = {
        (r["g"], r["pos"]): r["cum"]
        for r in running_sum_by_group(frame, ["g"], ["pos"], "v", "cum", num_chunks=8).collect()
    }
    total = {}
    want = {}
    for g, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        total[g] = total.get(g, 0) + v
        want[(g, pos)] = total[g]
    assert got == want


def test_dense_ids_follow_the_order(frame, rows):
    got = sorted((r["id"], r["g"], r["pos"]) for r in assign_dense_ids(frame, ["g", "pos"], "id", start=10, num_chunks=8).collect())
    want = [(i + 10, g, pos) for i, (g, pos, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))]
    assert got == want


def test_ranks_over_whole_table_share_ties(frame, rows):
    ranked = rank_within_all(frame, {"_up": ("v", False), "_down": ("v", True)})
    got = {r["pos"]: (r["_up"], r["_down"], r["_n"]) for r in ranked.collect()}
    values = [v for _, _, v in rows]
    for _, pos, v in rows:
        up = 1 + sum(1 for x in values if x < v)
        down = 1 + sum(1 for x in values if x > v)
        assert got[pos] == (up, down, len(rows))


def test_chunks_grow_with_the_input(spark, sf_dir, monkeypatch):
    lines = Tables(spark, sf_dir).order_lines
    setting = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert identity._num_chunks(lines, None) == setting
    assert identity._num_chunks(spark.createDataFrame([(1,)], "a int"), None) == setting
    monkeypatch.setattr(identity, "CHUNK_BYTES", 1_000)
    few = identity._num_chunks(lines, None)
    assert few > 2 * setting
    # A join reads both inputs; its own estimated size is not what counts.
    assert identity._num_chunks(lines.join(lines.withColumnRenamed("quantity", "q"), "order_id"), None) == pytest.approx(2 * few, abs=1)
