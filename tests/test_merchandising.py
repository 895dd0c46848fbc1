"""Baskets, price quantiles and levels of demand against brute force."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from keelson.operators.itemsets import frequent_sets
from keelson.plans import merchandising, sales
from keelson.plans.sales import latest_versions
from keelson.sources.tables import read_table


def _sales(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, "product_sales.parquet"))


def test_baskets_hold_every_frequent_set(spark, data_dir):
    lines = _sales(data_dir).dropna(subset=["customer_id", "product_id"])
    baskets = [set(map(int, b)) for b in lines.groupby(["customer_id", "sale_date"]).product_id.unique()]
    counts = Counter(",".join(map(str, found)) for basket in baskets for size in range(2, len(basket) + 1)
                     for found in itertools.combinations(sorted(basket), size))
    for per_baskets in (10_000, 2_000):
        rows = merchandising.bought_together(spark, data_dir, per_baskets).collect()
        assert {r.products: r.basket_count for r in rows} == {
            s: n for s, n in counts.items() if n * per_baskets >= len(baskets)}
        assert all(r.product_count == len(r.products.split(",")) for r in rows)


def test_price_quantiles_lie_within_their_rank_error(spark, data_dir):
    lines = _sales(data_dir).dropna(subset=["product_id", "price"])
    prices = defaultdict(list)
    for product, day, price in zip(lines.product_id, lines.sale_date, lines.price):
        prices[int(product), day.year].append(price)
        prices[int(product), None].append(price)
    rows = merchandising.price_quantiles(spark, data_dir).collect()
    assert len(rows) == len(prices)
    for r in rows:
        group = sorted(prices[r.product_id, r.year])
        assert r.line_count == len(group) and r.p05 <= r.p50 <= r.p95
        for share, price in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert price in group
            assert sum(p < price for p in group) <= (share + 0.01) * len(group)
            assert sum(p <= price for p in group) >= (share - 0.01) * len(group)


def cost(series, cuts) -> float:
    price = 2 * (np.diff(series)**2).mean() / 2 * math.log(len(series))
    return sum(((part - part.mean())**2).sum() for part in np.split(series, cuts)) + price * len(cuts)


@given(st.lists(st.integers(0, 3) | st.integers(50, 60), min_size=1, max_size=9))
def test_no_other_levels_cost_less(values):
    series = np.array(values, float)
    found = merchandising.level_changes(series)
    if len(set(values)) == 1:
        assert found == []
        return
    every = (cuts for n in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), n))
    assert cost(series, found) <= min(cost(series, list(cuts)) for cuts in every) + 1e-6


def test_breaks_name_the_month_and_both_levels(spark, data_dir):
    lines = latest_versions(read_table(spark, data_dir, "product_sales")).toPandas().dropna(subset=["product_id"])
    value = (lines.quantity.astype(float) * lines.price.astype(float)).fillna(0)
    months = value.groupby([lines.product_id.astype(int), pd.PeriodIndex(pd.to_datetime(lines.sale_date), freq="M")]).sum()
    expected = {}
    for product, revenue in months.groupby(level=0):
        series = revenue.droplevel(0)
        series = series.reindex(pd.period_range(series.index.min(), series.index.max(), freq="M"), fill_value=0)
        cuts = merchandising.level_changes(series.to_numpy())
        levels = [part.mean() for part in np.split(series.to_numpy(), cuts)]
        expected |= {(product, str(series.index[c])): (a, b) for c, a, b in zip(cuts, levels, levels[1:])}
    found = {(r.product_id, r.month): (r.level_before, r.level_after) for r in merchandising.product_demand_breaks(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    assert all(np.allclose(found[k], expected[k]) for k in found)


def test_frequent_sets_merge_equal_baskets_and_keep_rare_ones_out(spark):
    baskets = [list(range(1, 8))] * 40 + [[1, 2, 9]] * 5 + [[2, 3, 10 + n] for n in range(30)] + [[1]] * 50
    rows = spark.createDataFrame(list(enumerate(baskets)), "basket long, items array<long>")
    counts = Counter(found for b in baskets for size in range(2, len(b) + 1) for found in itertools.combinations(b, size))
    for least in (1, 5, 41, 1000):
        found = {tuple(sorted(r["items"])): r.freq for r in frequent_sets(rows, least).collect()}
        assert found == {s: n for s, n in counts.items() if n >= least}


def test_larger_tables_are_shared_by_more_tasks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(sales, "TASK_ROWS", 50)
    lines = read_table(spark, data_dir, "product_sales")
    assert latest_versions(lines).rdd.getNumPartitions() == lines.count() // 50 + 1
    cube = merchandising.sales_cube(spark, data_dir)
    finest = cube.where("NOT (all_products OR all_months OR all_customers)").count()
    assert cube.rdd.getNumPartitions() > 3 * (finest // 50)
