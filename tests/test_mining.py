"""Basket mining, sketches and models, checked against brute force."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bazaarflow import jobs


def basket_sets(duck):
    rows = duck.execute(
        "SELECT order_id, list(DISTINCT product_id) FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    return [sorted(r[1]) for r in rows]


def all_frequent_sets(baskets, min_count):
    counts = Counter()
    level = Counter(tuple([p]) for b in baskets for p in b)
    size = 1
    while level:
        frequent = {s: c for s, c in level.items() if c >= min_count}
        counts.update(frequent)
        size += 1
        level = Counter()
        for b in baskets:
            for s in combinations(b, size):
                if all(s[:i] + s[i + 1:] in frequent for i in range(size)):
                    level[s] += 1
    return counts


@pytest.fixture(scope="module")
def frequent(duck):
    baskets = basket_sets(duck)
    return len(baskets), all_frequent_sets(baskets, math.ceil(0.001 * len(baskets))), baskets


def test_frequent_sets_match_brute_force(spark, sf_dir, frequent):
    _, expected, _ = frequent
    got = {tuple(r.items): r.freq for r in jobs.frequent_product_sets(spark, sf_dir).collect()}
    assert got == dict(expected)


def test_association_rules_match_brute_force(spark, sf_dir, frequent):
    total, freq, _ = frequent
    expected = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for i, item in enumerate(s):
            a = s[:i] + s[i + 1:]
            conf = c / freq[a]
            if conf >= 0.3:
                expected[(a, item)] = (c / total, conf, conf / (freq[(item,)] / total))
    got = {
        (tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
        for r in jobs.association_rules(spark, sf_dir).collect()
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert all(abs(x - y) < 1e-9 * max(1, abs(y)) for x, y in zip(got[k], v))


def test_pairs_match_brute_force(spark, sf_dir, frequent):
    _, _, baskets = frequent
    pairs = Counter(p for b in baskets for p in combinations(b, 2))
    expected = {p: c for p, c in pairs.items() if c >= 5}
    got = {(r.product_a, r.product_b): r.orders_together for r in jobs.product_co_purchase_pairs(spark, sf_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    import os

    from tests.conftest import duck_for

    data = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    baskets = basket_sets(duck_for(data))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b in baskets:
        for p in b[1:]:
            ra, rb = find(b[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        find(b[0])
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    expected = {p: min(g) for g in groups.values() for p in g}
    got = {r.product_id: r.component_id for r in jobs.product_copurchase_components(spark, data).collect()}
    assert got == expected


def test_distinct_buyers_within_bounds(spark, sf_dir, duck):
    exact = dict(
        duck.execute(
            "SELECT l.product_id, COUNT(DISTINCT o.user_id) FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY 1"
        ).fetchall()
    )
    got = {r.product_id: r.buyers_estimate for r in jobs.approx_distinct_buyers_by_product(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - n) / n for p, n in exact.items() if n]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_quantiles_within_rank_bounds(spark, sf_dir, duck):
    rows = duck.execute(
        """SELECT CAST(date_trunc('month', o.order_date) AS DATE), s.v FROM shop_orders o
           JOIN (SELECT order_id, SUM(unit_price * quantity) v FROM order_lines GROUP BY 1) s ON o.order_id = s.order_id"""
    ).fetchall()
    by_month = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    got = {r.month_start: r for r in jobs.approx_order_value_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[m].orders == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[m][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_products_thresholds(spark, sf_dir, duck):
    units = dict(duck.execute("SELECT product_id, SUM(quantity) FROM order_lines WHERE quantity > 0 GROUP BY 1").fetchall())
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in jobs.approx_top_products(spark, sf_dir).collect()}
    for p, u in units.items():
        if u >= 0.002 * total:
            assert p in got
        if u < 0.0015 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - units[p]) <= 0.0005 * total


def test_stratified_sample_sizes(spark, sf_dir, duck):
    strata = dict(duck.execute("SELECT rating, COUNT(*) FROM reviews GROUP BY 1").fetchall())
    got = Counter(r.rating for r in jobs.stratified_review_sample(spark, sf_dir).collect())
    assert set(got) <= {1, 2, 3, 4, 5}
    for rating in (1, 2, 3, 4, 5):
        n = strata.get(rating, 0)
        assert abs(got.get(rating, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def test_segments_are_a_kmeans_fixed_point(spark, sf_dir):
    rows = jobs.shopper_segments(spark, sf_dir).collect()
    segs = {}
    for r in rows:
        segs.setdefault(r.segment, []).append((r.z_recency, r.z_frequency, r.z_monetary))
    assert sorted(segs) == [0, 1, 2, 3, 4]
    centres = {s: [sum(c) / len(v) for c in zip(*v)] for s, v in segs.items()}
    for r in rows:
        p = (r.z_recency, r.z_frequency, r.z_monetary)
        d = {s: sum((a - b) ** 2 for a, b in zip(p, c)) for s, c in centres.items()}
        assert d[r.segment] <= min(d.values()) + 1e-9


def test_recommendations_give_ten_known_products(spark, sf_dir, duck):
    rows = jobs.product_recommendations(spark, sf_dir).collect()
    per_user = Counter(r.user_id for r in rows)
    assert per_user and set(per_user.values()) == {10}
    products = {r[0] for r in duck.execute("SELECT product_id FROM order_lines UNION SELECT product_id FROM cart_lines").fetchall()}
    assert {r.product_id for r in rows} <= products


def test_components_settle_fast_on_a_long_chain(spark):
    # Made-up baskets forming one chain of 1000 products: order i holds
    # products i and i+1.  Plain label propagation would need ~1000 rounds.
    from bazaarflow.operators import baskets

    rows = [(i, i) for i in range(1, 1000)] + [(i, i + 1) for i in range(1, 1000)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    got = baskets.product_copurchase_components(lines, max_rounds=25).collect()
    assert len(got) == 1000
    assert {r["component_id"] for r in got} == {1}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_pairs_match_sql(spark, request, folder):
    from bazaarflow.operators import baskets
    from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

    data_dir = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    got = jobs.product_co_purchase_pairs(spark, data_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, baskets.PRODUCT_CO_PURCHASE_PAIRS_SQL))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_components_match_sql(spark, request, folder):
    from bazaarflow.operators import baskets
    from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

    data_dir = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    got = jobs.product_copurchase_components(spark, data_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, baskets.PRODUCT_COPURCHASE_COMPONENTS_SQL))


def test_distinct_buyer_sketches_start_small(spark, sf_dir, capsys):
    """A sketch of fixed size for each product would fill a task's memory."""
    jobs.approx_distinct_buyers_by_product(spark, sf_dir).explain()
    plan = capsys.readouterr().out
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
