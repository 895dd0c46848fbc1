"""Behaviours of the original statements that the reports keep on purpose."""

from __future__ import annotations

import pytest
from keelson.operators import membership, ranking


def _salaries(spark, values):
    return spark.createDataFrame([(v,) for v in values], "salary int")


@pytest.mark.parametrize("values,nested,top,at_rank", [
    ([9, 9, 8, 7], 7, 7, [8]),   # nested maxima and top-3 skip ties; rank 3 is 8
    ([9, 8], None, 8, []),       # no third value: one NULL row, the smallest of the top, no row
])
def test_three_third_highest_forms_disagree(spark, values, nested, top, at_rank):
    df = _salaries(spark, values)
    assert ranking.nested_max(df, "salary", 3, "v").first().v == nested
    assert ranking.smallest_of_top_distinct(df, "salary", 3, "v").first().v == top
    assert [r.salary for r in ranking.values_at_rank(df, "salary", 3).collect()] == at_rank


def test_not_in_with_a_null_returns_nothing(spark):
    products = spark.createDataFrame([(1,), (2,), (None,)], "product_id int")
    sold = spark.createDataFrame([(1,), (None,)], "product_id int")
    assert membership.without_match(products, sold, "product_id", null_aware=True).count() == 0
    assert sorted(r.product_id for r in membership.without_match(products, sold, "product_id").collect()
                  if r.product_id is not None) == [2]
    clean = sold.where("product_id IS NOT NULL")
    assert [r.product_id for r in membership.without_match(products, clean, "product_id", null_aware=True)
            .collect()] == [2]  # a NULL product never qualifies once the other side is non-empty
