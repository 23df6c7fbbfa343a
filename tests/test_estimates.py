"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pricelens.operators.quality import repeated_rows
from pricelens.plans import comparison as C


def _exact_offers(spark, tables):
    return C.normalized_offers(spark, tables).toPandas()


def test_rows_that_only_hash_alike_are_no_copies(spark):
    # Made-up rows; hashes pass over nulls, so all three have the same one.
    rows = [("a", 1, None, "x"), ("a", 1, "x", None), ("a", 1, "x", None)]
    table = spark.createDataFrame(rows, "source string, row_idx int, left string, right string")
    found = repeated_rows(table, "made_up", F.coalesce("left", F.lit("none"))).collect()
    assert list(map(tuple, found)) == [("made_up", "x", 2)]
