"""The type 2 merge on hand-derived scenarios, and its laws on generated batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from hashlib import sha1

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators import scd
from keelson.session import run_dir
from keelson.sources.tables import STAGING_SCHEMA

# Made-up tracked values: department_id, job_title, salary.
VALUES = {
    "A1": (41, "Cartographer", "51200.00"),
    "A2": (42, "Beekeeper", "47350.50"),
    "A3": (43, "Beekeeper", "49000.00"),
    "B1": (7, "Glazier", "38800.00"),
    "B2": (8, "Archivist", "44100.00"),
    "B3": (9, "Lockkeeper", "52750.25"),
    "B4": (7, "Master Glazier", "43900.00"),
    "N0": (None, None, None),
}
DIGESTS = {label: (row, sha1("|".join("" if v is None else str(v) for v in row).encode()).hexdigest().upper())
           for label, row in VALUES.items()}
T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)


def _stage(spark, rows):
    """rows: (employee_id, full_name, digest label). The people named are made up for the test."""
    out = []
    for emp, name, label in rows:
        (dept, title, pay), _ = DIGESTS[label]
        out.append((emp, name, dept, title, None if pay is None else Decimal(pay)))
    return spark.createDataFrame(out, STAGING_SCHEMA)


def _label(row_hash):
    return next(k for k, (_, h) in DIGESTS.items() if h == row_hash)


def _rows(dim):
    return sorted((r.employee_id, _label(r.row_hash), r.is_current, r.start_date, r.end_date)
                  for r in dim.collect())


def test_digests(spark):
    rows = [(i, "x", label) for i, label in enumerate(DIGESTS)]
    got = {r.employee_id: r.row_hash for r in scd.with_row_hash(_stage(spark, rows)).collect()}
    assert got == {i: DIGESTS[label][1] for i, label in enumerate(DIGESTS)}


def test_scenario_a(spark):
    first = _stage(spark, [(1, "Wren Oduya", "A1"), (2, "Ilse Tamm", "A2")])
    second = _stage(spark, [(1, "Wren Oduya", "A1"), (2, "Ilse Tamm", "A3")])
    dim = scd.initial_load(first, T1)
    assert _rows(dim) == [(1, "A1", True, T1, None), (2, "A2", True, T1, None)]
    literal = scd.merge(dim, second, T2, reinsert=False)
    assert _rows(literal) == [(1, "A1", True, T1, None), (2, "A2", False, T1, T2)]
    assert _rows(scd.merge(literal, second, T3, reinsert=False)) == [
        (1, "A1", True, T1, None), (2, "A2", False, T1, T2), (2, "A3", True, T3, None)]
    assert _rows(scd.merge(dim, second, T2)) == [
        (1, "A1", True, T1, None), (2, "A2", False, T1, T2), (2, "A3", True, T2, None)]


def test_scenario_b(spark):
    t_load, t_merge = dt.datetime(2025, 2, 11, 8, 30), dt.datetime(2025, 2, 11, 9, 45)
    stage = _stage(spark, [(1, "Pio Varga", "B1"), (2, "Noor Eklund", "B2"), (3, "Juno Abara", "B3")])
    dim = scd.merge(scd.initial_load(stage.limit(0), t_load), stage, t_load)
    corrected = _stage(spark, [(1, "Pio Varga", "B4"), (2, "Noor Eklund", "B2"), (3, "Juno Abara", "B3")])
    assert _rows(scd.merge(dim, corrected, t_merge)) == [
        (1, "B1", False, t_load, t_merge), (1, "B4", True, t_merge, None),
        (2, "B2", True, t_load, None), (3, "B3", True, t_load, None)]


# Batches of up to four keys, each staged with one of three tracked values, or absent.
batches = st.lists(st.dictionaries(st.integers(1, 4), st.sampled_from(["B1", "B2", "N0"]), max_size=4),
                   min_size=1, max_size=4)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(plan=batches, reinsert=st.booleans())
def test_merge_laws(spark, plan, reinsert):
    instants = [dt.datetime(2025, 1, 1) + dt.timedelta(days=30 * i) for i in range(len(plan))]
    loader = scd.DimensionLoader(spark, run_dir(spark, "merge_laws"), reinsert)
    loader.declare()
    for ts, staged in zip(instants, plan):
        loader.apply(_stage(spark, [(k, f"n{k}", v) for k, v in staged.items()]), ts)
    rows = _rows(loader.read())
    by_key = {}
    for key, label, current, start, end in rows:
        by_key.setdefault(key, []).append((start, end, current, label))
    for key, versions in by_key.items():
        versions.sort()
        # Versions abut: each closed version ends where the next one starts, or at a
        # later staging for the close-only merge.
        for (s1, e1, c1, _), (s2, _, _, _) in zip(versions, versions[1:]):
            assert not c1 and e1 is not None and e1 <= s2
            if reinsert:
                assert e1 == s2
        currents = [v for v in versions if v[2]]
        assert len(currents) <= 1
        if reinsert:
            assert len(currents) == 1
        assert all((end is None) == current for _, end, current, _ in versions)
    # Applying a batch again changes nothing.
    assert not loader.apply(_stage(spark, [(1, "again", "B4")]), instants[-1])
    assert _rows(loader.read()) == rows
