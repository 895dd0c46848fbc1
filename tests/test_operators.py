"""Operators on small hand-built rows, odd rows included, checked against brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from keelson.operators import components, duplicates, hierarchy, keys, ranking, scd
from keelson.plans import dimension
from keelson.session import run_dir
from keelson.sources.tables import STAGING_SCHEMA, read_table

T1, T2, T3 = dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 2, 1, 6), dt.datetime(2025, 3, 1, 6)


def _stage(spark, rows):
    # The employees staged in these tests (Ann, Bo, Cy, ...) are made up for the test.
    return spark.createDataFrame(
        [(e, n, d, j, None if s is None else Decimal(s)) for e, n, d, j, s in rows], STAGING_SCHEMA)


def test_row_hash_known_value(spark):
    df = _stage(spark, [(1, "A", 10, "Analyst", "60000.00"), (2, "B", None, None, None)])
    got = {r.employee_id: r.row_hash for r in scd.with_row_hash(df).collect()}
    assert got[1] == "556FB47B7A062455FB36A631EDC5B46A5F661C78"
    assert got[2] == hashlib.sha1(b"||").hexdigest().upper()  # NULL hashes as empty text


def test_clean_batch_rejects_null_and_conflicting_keys(spark):
    df = _stage(spark, [
        (1, "Ann", 10, "Analyst", "100.00"),
        (1, "Ann", 10, "Analyst", "100.00"),  # identical copy counts once
        (2, "Bo", 10, "Analyst", "100.00"),
        (2, "Bo", 10, "Analyst", "200.00"),  # same key, other salary: refused
        (None, "Nobody", 10, "Analyst", "1.00"),
        (3, None, None, None, None),
    ])
    clean, rejected = scd.clean_batch(df)
    assert sorted(r.employee_id for r in clean.collect()) == [1, 3]
    reasons = sorted((r.employee_id or 0, r.reason) for r in rejected.collect())
    assert reasons == [(0, "null key"), (2, "conflicting key"), (2, "conflicting key")]


@pytest.mark.parametrize("slots", [1, 4, scd.CONFLICT_SLOTS])
def test_keys_that_share_a_slot_with_a_conflict_stay_clean(spark, monkeypatch, slots):
    monkeypatch.setattr(scd, "CONFLICT_SLOTS", slots)
    rows = [(i, "Ann", 10, "Analyst", "100.00") for i in range(40)] * 2
    rows += [(7, "Ann", None, "Analyst", "100.00"), (8, None, 10, "Analyst", "100.00"), (None, "Ann", 10, "Analyst", "100.00")]
    clean, rejected = scd.clean_batch(_stage(spark, rows))
    assert sorted(r.employee_id for r in clean.collect()) == [i for i in range(40) if i not in (7, 8)]
    assert Counter((r.employee_id, r.reason) for r in rejected.collect()) == {
        (7, "conflicting key"): 3, (8, "conflicting key"): 3, (None, "null key"): 1}


def test_only_rows_near_a_conflict_are_shuffled_to_find_the_refused(spark, tmp_path, capsys):
    _stage(spark, [(i, "Ann", 10, "Analyst", "100.00") for i in range(9)]).write.parquet(f"{tmp_path}/stage")
    _, rejected = scd.clean_batch(spark.read.parquet(f"{tmp_path}/stage"))
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rejected.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)
    plan = capsys.readouterr().out.splitlines()
    merge = next(i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    exchange = next(i for i, line in enumerate(plan) if i > merge and "Exchange hashpartitioning" in line)
    assert "BroadcastHashJoin" in "".join(plan[exchange + 1:exchange + 4])


def _load(spark, batches, reinsert=True):
    loader = scd.DimensionLoader(spark, run_dir(spark, "dimension_test"), reinsert)
    loader.declare()
    for ts, rows in batches:
        assert loader.apply(_stage(spark, rows), ts)
    return loader


def _versions(loader):
    return sorted((r.employee_id, r.salary, r.is_current, r.start_date, r.end_date)
                  for r in loader.read().collect())


def test_type2_versions_and_untracked_columns(spark):
    loader = _load(spark, [
        (T1, [(1, "Ann", 10, "Analyst", "100.00"), (2, "Bo", 10, "Analyst", "100.00")]),
        # 1 changes salary; 2 only changes its name (untracked); 3 is new.
        (T2, [(1, "Ann", 10, "Analyst", "150.00"), (2, "BO", 10, "Analyst", "100.00"),
              (3, "Cy", None, None, None)]),
        # 1 is missing (keeps its version); 3 gains a title.
        (T3, [(2, "BO", 10, "Analyst", "100.00"), (3, "Cy", None, "Clerk", None)]),
    ])
    assert _versions(loader) == [
        (1, Decimal("100.00"), False, T1, T2),
        (1, Decimal("150.00"), True, T2, None),
        (2, Decimal("100.00"), True, T1, None),
        (3, None, False, T2, T3),
        (3, None, True, T3, None),
    ]
    names = {r.employee_id: r.full_name for r in loader.read().where("is_current").collect()}
    assert names[2] == "Bo"


def test_close_only_merge_inserts_at_next_staging(spark):
    loader = _load(spark, [
        (T1, [(1, "Ann", 10, "Analyst", "100.00")]),
        (T2, [(1, "Ann", 10, "Analyst", "150.00")]),
        (T3, [(1, "Ann", 10, "Analyst", "150.00")]),
    ], reinsert=False)
    assert _versions(loader) == [
        (1, Decimal("100.00"), False, T1, T2),
        (1, Decimal("150.00"), True, T3, None),
    ]


def test_loader_resumes_and_never_applies_a_batch_twice(spark):
    loader = _load(spark, [(T1, [(1, "Ann", 10, "Analyst", "100.00"), (None, "x", 1, "y", "1.00")])])
    before = _versions(loader)
    again = scd.DimensionLoader(spark, loader.root)
    assert again.applied_through() == T1
    assert not again.apply(_stage(spark, [(1, "Ann", 20, "Lead", "900.00")]), T1)
    assert _versions(again) == before
    assert [r.reason for r in again.quarantine().collect()] == ["null key"]


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 2, 3, None]), rng.choice([None, 1, 2]), rng.choice([None, 5, 6]),
             rng.choice(["a", "b", None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k bigint, v1 int, v2 int, other string")
    got = sorted(ranking.latest_per_key(df, "k", ["v1", "v2"]).collect(), key=lambda r: str(r.k))

    def rank(row):  # NULL lowest in every field
        return tuple((x is not None, x) for x in row[1:])

    best = {}
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    assert [tuple(r) for r in got] == sorted(best.values(), key=lambda r: str(r[0]))


def test_row_numbers_follow_the_total_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int")
    numbered, n = keys.number_rows(df, ["a", "b"], name="rn", start=10, partitions=4)
    got = sorted((r.rn, r.a, r.b) for r in numbered.collect())
    assert n == 500
    assert got == [(i + 10, a, b) for i, (a, b) in enumerate(sorted(rows))]


def test_ranks_with_ties_and_nulls(spark):
    rows = [("x", 5), ("x", 5), ("x", 3), ("x", None), ("y", 1), (None, 7), (None, 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted((r.g or "", r.v or 0, r.rank) for r in ranking.rank_within(df, "g", "v").collect())
    assert got == [("", 7, 1), ("", 7, 1), ("x", 0, 4), ("x", 3, 3), ("x", 5, 1), ("x", 5, 1), ("y", 1, 1)]
    # Descending with gaps: 7, 7 hold rank 1, 5, 5 rank 3, 3 rank 5, 1 rank 6, NULL last.
    assert [r.v for r in ranking.values_at_rank(df.select("v"), "v", 3).collect()] == [5]
    assert [r.v for r in ranking.values_at_rank(df.select("v"), "v", 2).collect()] == []


def test_duplicate_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,), (3,)], "k int")
    assert duplicates.repeat_total(df, "k").first()[0] == 3 * 2 + 2 * 1
    assert duplicates.surplus_rows(df, "k").first()[0] == 2 + 1
    repeated = {(r.k, r.row_count) for r in duplicates.repeated_keys(df, "k").collect()}
    assert repeated == {(1, 3), (None, 2)}


def test_losing_ids_keep_the_smallest_per_group(spark):
    rows = [("a@x", 1), ("a@x", 2), ("a@x", 2), ("b@x", 3), ("b@x", 3), (None, 4), (None, 5), ("c@x", 6)]
    df = spark.createDataFrame(rows, "email string, id int")
    assert sorted(r.id for r in duplicates.losing_ids(df, "email", "id").collect()) == [2, 3, 5]


def test_hierarchy_statuses(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 4), (6, 7), (7, 6), (8, 7)]
    rows += [(100 + i, 100 + i - 1 if i else 3) for i in range(40)]  # a long chain below 3
    nodes = spark.createDataFrame([(i, m, f"n{i}") for i, m in rows], "employee_id bigint, manager_id bigint, name string")
    got = {r.employee_id: (r.status, list(r.path)) for r in hierarchy.resolve_paths(nodes).collect()}
    assert got[3] == ("reachable", [1, 2, 3])
    assert got[139][0] == "reachable" and len(got[139][1]) == 43
    assert got[4][0] == got[5][0] == "missing manager"
    assert got[6][0] == got[7][0] == got[8][0] == "loop"


def test_last_two_difference_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        key = 1 if i % 3 else rng.randint(2, 40)  # key 1 holds two thirds of the rows
        rows.append((key, dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 9)), i,
                     rng.choice([None, 1, 50, 100])))
    df = spark.createDataFrame(rows, "k bigint, d date, id bigint, score int")
    got = {r.k: r.diff for r in ranking.last_two_difference(df, "k", ["d", "id"], "score", "diff").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]), reverse=True)
        if len(mine) >= 2:
            a, b = mine[0][3], mine[1][3]
            expected[key] = None if a is None or b is None else a - b
    assert got == expected


@pytest.mark.parametrize("reinsert", [True, False])
def test_set_based_load_equals_batch_by_batch(spark, reinsert):
    batches = [
        (T1, [(1, "Ann", 10, "Analyst", "100.00"), (2, "Bo", 10, "Analyst", "100.00"),
              (2, "Bo", 10, "Analyst", "300.00"), (None, "x", 1, "y", "1.00")]),
        (T2, [(1, "Ann", 10, "Analyst", "150.00"), (2, "Bo", 10, "Analyst", "100.00"),
              (3, "Cy", None, None, None)]),
        (T3, [(1, "Ann", 10, "Analyst", "100.00"), (3, "Cy", None, "Clerk", None)]),
        (dt.datetime(2025, 4, 1, 6), [(1, "Ann", 10, "Analyst", "100.00"), (2, "Bo", 20, "Lead", "100.00")]),
    ]
    one_by_one = _load(spark, batches, reinsert)
    feed = None
    for ts, rows in batches:
        part = _stage(spark, rows).withColumn("snapshot_ts", F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))
        feed = part if feed is None else feed.unionByName(part)
    together = scd.DimensionLoader(spark, run_dir(spark, "dimension_test"), reinsert)
    together.declare()
    assert together.apply_all(feed.where(F.col("snapshot_ts") <= F.lit("2025-01-01 06:00:00").cast("timestamp_ntz"))) == 1
    assert together.apply_all(feed) == 3  # resumes after the first batch
    assert together.apply_all(feed) == 0
    assert _versions(together) == _versions(one_by_one)
    refused = sorted((r.batch_ts, r.employee_id or 0, r.reason) for r in together.quarantine().collect())
    assert refused == sorted((r.batch_ts, r.employee_id or 0, r.reason) for r in one_by_one.quarantine().collect())
    assert together.state()["batch_seq"] == 4


def test_versions_computed_from_the_feed_equal_a_load(spark, data_dir):
    feed = read_table(spark, data_dir, "employee_snapshots")
    loader = dimension.load_dimension(spark, data_dir)
    for computed, loaded in ((scd.feed_versions(feed), loader.read()), (scd.feed_rejections(feed), loader.quarantine())):
        assert computed.columns == loaded.columns
        assert Counter(computed.collect()) == Counter(loaded.collect())


def test_close_only_load_computes_hashes_after_the_shuffle(spark, tmp_path, capsys):
    stage = _stage(spark, [(1, "Ann", 10, "Analyst", "60000.00"), (2, "Bo", None, None, None)])
    stored = F.when(F.col("employee_id") == 2, F.lit("kept as stored")).alias("row_hash")
    stage.select(F.lit(T1).cast("timestamp_ntz").alias("_ts"), "*", stored).write.parquet(f"{tmp_path}/rows")
    hashed = scd._with_missing_hashes(spark.read.parquet(f"{tmp_path}/rows"))
    assert {r.employee_id: r.row_hash for r in hashed.collect()} == {
        1: "556FB47B7A062455FB36A631EDC5B46A5F661C78", 2: "kept as stored"}
    scd._versions_close_only(hashed).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert "sha" in plan[:plan.index("Exchange")] and "sha" not in plan[plan.index("Exchange"):]


def test_merges_of_a_feed_with_few_snapshots(spark, data_root, tmp_path):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "employee_snapshots")
    first = feed.agg(F.min("snapshot_ts")).first()[0]
    for name, rows in (("none", feed.limit(0)), ("one", feed.where(F.col("snapshot_ts") == F.lit(first)))):
        rows.write.parquet(f"{tmp_path}/{name}/employee_snapshots.parquet")
    assert dimension.scd2_initial_load(spark, f"{tmp_path}/none").count() == 0
    assert dimension.scd2_merge(spark, f"{tmp_path}/none").count() == 0
    one = dimension.scd2_initial_load(spark, f"{tmp_path}/one").count()
    assert one > 0 and one == dimension.scd2_merge_literal(spark, f"{tmp_path}/one").count()


def test_component_rounds_broadcast_no_edges(spark, tmp_path, capsys):
    spark.range(100).selectExpr("id + 1 AS u", "id AS v").write.parquet(f"{tmp_path}/edges")
    edges = spark.read.parquet(f"{tmp_path}/edges")
    for step in (components._link_larger, components._link_smaller):
        step(edges).explain()
    assert "Broadcast" not in capsys.readouterr().out
