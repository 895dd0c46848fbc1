"""Names at most two edits apart, against a comparison of all pairs. Names are made up."""

from __future__ import annotations

import os
import random
from itertools import product

import pandas as pd
import pytest

from keelson.operators.similarity import _keys, _places, similar_pairs
from keelson.plans.lifecycle import customer_name_matches


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(texts: list[str], most: int) -> dict[tuple[str, str], int]:
    pairs = ((a, b) for i, a in enumerate(sorted(texts)) for b in sorted(texts)[i + 1:] if abs(len(a) - len(b)) <= most)
    return {(a, b): d for a, b in pairs if (d := distance(a, b)) <= most}


@pytest.mark.parametrize("most", [1, 2, 3])
def test_no_pair_is_missed(spark, most):
    draw = random.Random(most)
    texts = {"".join(draw.choices("ab\u00e9\U0001f600", k=draw.randrange(1, 9))) for _ in range(120)}
    long = "".join(draw.choices("abcdefgh ", k=400))
    texts |= {long, long[1:], long[:200] + "x" + long[200:], long[:50] + long[53:]}
    found = similar_pairs(spark.createDataFrame([(t,) for t in texts], "name string"), "name", most).collect()
    assert len(found) == len({(r.a, r.b) for r in found})
    assert {(r.a, r.b): r.distance for r in found} == near(list(texts), most)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_short_repetitive_and_missing_texts(spark, most):
    texts = ["".join(t) for n in range(1, 6) for t in product("ab", repeat=n)] + ["a" * 9, "a" * 11, "ab" * 5]
    found = similar_pairs(spark.createDataFrame([(t,) for t in [*texts, "", None]], "name string"), "name", most).collect()
    assert len(found) == len({(r.a, r.b) for r in found})
    assert {(r.a, r.b): r.distance for r in found} == near(texts, most)


def test_a_common_first_name_alone_brings_no_names_together(spark):
    # Made-up names: a third of each is the same first name, the rest is drawn by chance.
    draw = random.Random(5)
    names = {"maria " + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(300)}
    keys = _keys(spark.createDataFrame([(n,) for n in names], "text string"), _places(2), 2)
    met = keys.join(keys.withColumnRenamed("text", "other"), "key").where("text < other").select("text", "other").distinct()
    assert met.count() < len(names)


def test_customer_names(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    customers = pd.read_parquet(os.path.join(data_dir, "customers.parquet")).dropna(subset=["customer_name"])
    held = customers.customer_id.groupby(customers.customer_name.str.lower().str.strip()).nunique().to_dict()
    held.pop("", None)
    expected = {(*pair, d, held[pair[0]], held[pair[1]]) for pair, d in near(list(held), 2).items()}
    expected |= {(name, name, 0, n, n) for name, n in held.items() if n > 1}
    assert {tuple(r) for r in customer_name_matches(spark, data_dir).collect()} == expected


def test_pieces_are_not_broadcast(spark, tmp_path, capsys):
    # Made-up names.
    rows = [(i, f"name {i}", None) for i in range(50)]
    spark.createDataFrame(rows, "customer_id long, customer_name string, email string").write.parquet(f"{tmp_path}/customers.parquet")
    customer_name_matches(spark, str(tmp_path)).explain()
    assert "Broadcast" not in capsys.readouterr().out
