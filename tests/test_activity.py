"""Profiles of free-form properties, against a plain reading with Python's JSON parser."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from keelson.plans.activity import event_property_profile, property_profile

NAMES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def refuse(name):
    raise ValueError(name)


def plain_profile(texts):
    found = defaultdict(list)
    found[None, None] = []
    for text in texts:
        try:
            value = json.loads(text or "", parse_constant=refuse)
        except ValueError:
            value = None
        if isinstance(value, dict):
            for name, v in value.items():
                found[name, NAMES[type(v)]].append(v)
        else:
            found[None, None].append(0)
    share = {k: (Decimal(len(v) * 100) / len(texts)).quantize(Decimal("0.01"), ROUND_HALF_UP) for k, v in found.items()}
    return {(*k, len(v), share[k], *((float(min(v)), float(max(v))) if k[1] == "number" else (None, None))) for k, v in found.items()}


def test_odd_properties(spark):
    texts = ['{"k": 9, "a": "x", "b": null, "c": [1], "d": {"e": 1}, "f": true, "g": -1.5e3}', '{"k":1,"k":2}', ' { "a" : "5" } ',
             '{"K": 123456789012345678901234567890}', '{"": 0.1, "a b.c": false}', "{}", "[1, 2]", "5", "null", "", None, "{bad",
             '{"x": 1} more', '{"x": 1}{"y": 2}', '{"x": 1},{"y": 2}', '{"n": NaN}', '{"k": "text"}', "{'k': 1}", '{"k": \'x\'}']
    rows = spark.createDataFrame([(t,) for t in texts], "props string")
    found = {tuple(r) for r in property_profile(rows, "props").collect()}
    # Which value of a repeated name counts is open; here it is the first.
    assert found == plain_profile([t.replace('"k":2', '"k":1') if t else t for t in texts])


def test_events(spark, data_dir):
    texts = pd.read_parquet(os.path.join(data_dir, "events.parquet")).props.tolist()
    assert {tuple(r) for r in event_property_profile(spark, data_dir).collect()} == plain_profile(texts)


def test_the_row_of_events_without_properties_is_always_there(spark):
    rows = spark.createDataFrame([('{"k": 1}',)], "props string")
    assert [r.event_count for r in property_profile(rows, "props").where("property IS NULL").collect()] == [0]
    assert property_profile(rows.limit(0), "props").count() == 1
