"""Customer life-cycle jobs without a plain SQL form, checked by brute force and held-out outcomes."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq

from keelson.operators.influence import page_rank
from keelson.plans import lifecycle


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_customer_account_merge(spark, data_dir):
    customers = _table(data_dir, "customers")
    lowest = {int(c): int(c) for c in customers.customer_id}
    holders = {}
    for c, email in zip(customers.customer_id, customers.email):
        if isinstance(email, str) and email.strip():
            holders.setdefault(email.strip().lower(), set()).add(int(c))
    changed = True
    while changed:
        changed = False
        for ids in holders.values():
            first = min(lowest[i] for i in ids)
            for i in ids:
                changed |= lowest[i] != first
                lowest[i] = first
    expected = {first: [0, 0, 0, 0, 0, set()] for first in lowest.values()}
    for first in lowest.values():
        expected[first][0] += 1
    for name, amount, at in (("customer_orders", "order_amount", 1), ("payments", "amount", 3)):
        for c, value in zip(*(_table(data_dir, name)[k] for k in ("customer_id", amount))):
            if not pd.isna(c) and int(c) in lowest:
                expected[lowest[int(c)]][at] += 1
                expected[lowest[int(c)]][at + 1] += 0 if pd.isna(value) else value
    subs = _table(data_dir, "subscriptions")
    for c, s in zip(subs.customer_id, subs.subscription_id):
        if int(c) in lowest:
            expected[lowest[int(c)]][5].add(s)
    got = {r[0]: list(r[1:]) for r in lifecycle.customer_account_merge(spark, data_dir).collect()}
    assert got == {c: [*v[:5], len(v[5])] for c, v in expected.items()}


def test_follower_rank(spark, data_dir):
    pairs = _table(data_dir, "follows").dropna().drop_duplicates().astype("int64")
    ids = {m: i for i, m in enumerate(sorted({*pairs.user_id, *pairs.follower_id}))}
    passed = np.zeros((len(ids), len(ids)))
    for user, follower in zip(pairs.user_id, pairs.follower_id):
        passed[ids[user], ids[follower]] = 1
    following = passed.sum(axis=0)
    passed = np.where(following > 0, passed / np.maximum(following, 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15))
    got = {r.user_id: r.influence for r in lifecycle.follower_rank(spark, data_dir).collect()}
    assert got.keys() == ids.keys()
    assert all(abs(got[m] / exact[i] - 1) < 0.001 for m, i in ids.items())


def test_influence_of_nobody(spark):
    assert page_rank(spark.createDataFrame([(None, 1)], "a long, b long"), "a", "b").count() == 0


def test_customer_lapse_risk(spark, data_root, tmp_path):
    data_dir, cutoff = os.path.join(data_root, "sf0.1"), dt.date(2025, 5, 15)
    rows = lifecycle.customer_lapse_risk(spark, data_dir).toPandas().set_index("customer_id").lapse_probability
    orders = _table(data_dir, "customer_orders").dropna(subset=["customer_id"])
    before = orders[orders.order_date < cutoff]
    active = before[before.order_date >= dt.date(2025, 2, 15)].customer_id.unique()
    after = orders[(orders.order_date >= cutoff) & (orders.order_date < dt.date(2025, 6, 15))]
    assert sorted(rows.index) == sorted(active) and rows.between(0, 1).all()
    lapsed = ~rows.index.isin(after.customer_id)

    def area(score: pd.Series) -> float:
        ranks, n = score.rank().to_numpy(), lapsed.sum()
        return (ranks[lapsed].sum() - n * (n + 1) / 2) / (n * (len(lapsed) - n))

    assert area(rows) >= area(-before.groupby("customer_id").size().reindex(rows.index)) - 0.03
    assert abs(rows.mean() - lapsed.mean()) <= 0.05
    # Later orders change nothing.
    table = pq.read_table(os.path.join(data_dir, "customer_orders.parquet"))
    pq.write_table(table.filter(pc.less(table["order_date"], cutoff)), tmp_path / "customer_orders.parquet")
    again = lifecycle.customer_lapse_risk(spark, str(tmp_path)).toPandas().set_index("customer_id").lapse_probability
    pd.testing.assert_series_equal(again.sort_index(), rows.sort_index())


def test_lapse_risk_without_history(spark, tmp_path, data_root):
    table = pq.read_table(os.path.join(data_root, "odd", "customer_orders.parquet"))
    pq.write_table(table.slice(0, 0), tmp_path / "customer_orders.parquet")
    assert lifecycle.customer_lapse_risk(spark, str(tmp_path)).count() == 0
