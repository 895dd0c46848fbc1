"""Results must not depend on the session time zone: instants are wall-clock values.

The session that calls a job may run in any zone; loads and reports are rerun here in
a zone with daylight saving and compared with the SQL statement of the same result.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from keelson.plans import dimension
from keelson.session import run_dir


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_dimension_load_in_another_zone(new_york, data_dir):
    loader = dimension.load_dimension(new_york, data_dir, root=run_dir(new_york, "dimension_zone"))
    assert_same(loader.read().select(*dimension.VERSION_COLUMNS), duck(data_dir),
                dimension.EMPLOYEE_DIMENSION_LOAD_SQL)
