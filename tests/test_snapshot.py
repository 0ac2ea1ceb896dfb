"""The bounded snapshot (last 60 clean rows per ticker) equals the latest row
of the full silver build, value for value."""

import pytest

from quotelake.operators.clean import clean
from quotelake.operators.indicators import build_silver
from quotelake.sources.tables import read_table
from tests.support import spark_rows


@pytest.mark.parametrize("n", [1, 20, 200])
def test_newest_rows_equal_the_full_build(spark, data_root, n):
    from pyspark.sql import functions as F

    from quotelake.operators.snapshot import newest_silver_rows

    bronze = read_table(spark, f"{data_root}/odd", "bronze_quotes")
    got = sorted(spark_rows(newest_silver_rows(clean(bronze), n)), key=repr)
    full = build_silver(bronze).orderBy(F.col("timestamp").desc(), F.col("symbol")).limit(n)
    assert got == sorted(spark_rows(full), key=repr)
