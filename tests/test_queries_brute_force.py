"""Reports that plain SQL cannot state exactly, checked against brute force in pandas.

Organisation walks are redone by following manager pointers one step at a time;
approximate reports are held to their error bounds against exact counts.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
import pytest

from keelson.plans import dimension, sales


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _walk(emp: pd.DataFrame) -> dict:
    """employee_id -> (reason or None, path of ids root..employee), by single steps."""
    manager = {int(e): (None if pd.isna(m) else int(m)) for e, m in zip(emp.employee_id, emp.manager_id)}
    out = {}
    for start in manager:
        path, seen, node = [start], {start}, start
        while True:
            parent = manager[node]
            if parent is None:
                out[start] = (None, path[::-1])
                break
            if parent not in manager:
                out[start] = ("missing manager", None)
                break
            if parent in seen:
                out[start] = ("loop", None)
                break
            seen.add(parent)
            path.append(parent)
            node = parent
    return out


def test_approx_top_products(spark, data_dir):
    lines = _table(data_dir, "product_sales")
    share = lines.product_id.value_counts(dropna=True) / len(lines)
    got = {r.product_id: r.row_share for r in sales.approx_top_products(spark, data_dir).collect()}
    assert set(share[share >= 0.05].index) <= set(got)
    for product, estimate in got.items():
        assert share[product] >= 0.04
        assert abs(estimate - share[product]) <= 0.005


def test_approx_distinct_buyers(spark, data_dir):
    lines = _table(data_dir, "product_sales")
    exact = lines.groupby("product_id", dropna=False).customer_id.nunique(dropna=True)
    rows = sales.approx_distinct_buyers(spark, data_dir).collect()
    got = {(None if r.product_id is None else r.product_id): r.buyers for r in rows}
    assert len(rows) == len(got) == len(exact)
    for product, n in exact.items():
        key = None if pd.isna(product) else int(product)
        bound = 1 if n < 20 else 0.05 * n
        assert abs(got[key] - n) <= bound, (key, got[key], n)


def test_revenue_forecast_is_consistent(spark, data_dir):
    out = sales.revenue_forecast(spark, data_dir)
    rows = out.collect()
    ids = [r.product_id for r in rows]
    assert len(ids) == len(set(ids)) and None not in ids
    for r in rows:
        assert r.forecast_revenue >= 0
        assert r.forecast_month > r.last_month


def _simulate_literal_load(feed: pd.DataFrame) -> set:
    """The close-only merge, one snapshot at a time, in plain Python."""
    from hashlib import sha1

    def digest(row):
        dept = "" if pd.isna(row.department_id) else str(int(row.department_id))
        title = "" if row.job_title is None else row.job_title
        pay = "" if row.salary is None or pd.isna(row.salary) else f"{Decimal(row.salary):.2f}"
        return sha1(f"{dept}|{title}|{pay}".encode()).hexdigest().upper()

    current, versions = {}, []
    for ts, snap in sorted(feed.groupby("snapshot_ts"), key=lambda kv: kv[0]):
        snap = snap[snap.employee_id.notna()]
        cols = ["employee_id", "full_name", "department_id", "job_title", "salary"]
        distinct = snap[cols].astype(object).where(snap[cols].notna(), None).drop_duplicates()
        counts = distinct.employee_id.value_counts()
        clean = distinct[distinct.employee_id.map(counts) == 1]
        for row in clean.itertuples(index=False):
            key, h = int(row.employee_id), digest(row)
            if key in current:
                i = current[key]
                if versions[i]["row_hash"] != h:
                    versions[i].update(is_current=False, end_date=ts.to_pydatetime())
                    del current[key]
            else:
                versions.append(dict(employee_id=key, row_hash=h, is_current=True,
                                     start_date=ts.to_pydatetime(), end_date=None))
                current[key] = len(versions) - 1
    return {(v["employee_id"], v["row_hash"], v["is_current"], v["start_date"], v["end_date"])
            for v in versions}


def test_employee_dimension_load_literal(spark, data_dir):
    expected = _simulate_literal_load(_table(data_dir, "employee_snapshots"))
    rows = dimension.employee_dimension_load_literal(spark, data_dir).collect()
    got = {(r.employee_id, r.row_hash, r.is_current, r.start_date, r.end_date) for r in rows}
    assert len(rows) == len(got)
    assert got == expected


def test_revenue_forecast_matches_least_squares(spark, data_dir):
    import numpy as np

    from compare import duck

    latest = duck(data_dir).sql(sales.SALES_LATEST_VERSION_SQL).df()
    latest = latest[latest.product_id.notna()]
    latest["month"] = pd.to_datetime(latest.sale_date).dt.to_period("M")
    amount = latest.order_amount.map(lambda v: None if v is None or pd.isna(v) else float(v))
    monthly = latest.assign(amount=amount).groupby(["product_id", "month"]).amount.sum(min_count=0).fillna(0.0)
    got = {r.product_id: r for r in sales.revenue_forecast(spark, data_dir).collect()}
    assert len(got) == monthly.index.get_level_values(0).nunique()
    for product, series in monthly.groupby(level=0):
        recent = series.droplevel(0).sort_index()
        t = np.array([p.year * 12 + p.month for p in recent.index], dtype=float)
        y = recent.to_numpy(dtype=float)
        if len(t) > 1 and np.ptp(t) > 0:
            slope, intercept = np.polyfit(t, y, 1)
            trend = intercept + slope * (t[-1] + 1)
        else:
            trend = y.mean()
        row = got[int(product)]
        assert row.months_observed == len(t)
        assert float(row.forecast_revenue) == pytest.approx(max(trend, 0.0), abs=0.02)
        assert float(row.trailing_3_month_avg) == pytest.approx(y[-3:].mean(), abs=0.01)


NOON = pd.Timestamp("2025-06-15 12:00:00")


def _ids(df, *columns) -> list:
    return sorted(tuple(r[c] for c in columns) for r in df.collect())

