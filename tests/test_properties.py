"""Laws of the comparison: order independence, minimality and incremental merges."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.operators import offers as O

OFFERS = "source string, source_ord long, row_idx long, item_key string, item string, description string, price decimal(18,6)"

offer_rows = st.lists(
    st.tuples(
        st.integers(0, 4),                        # source_ord
        st.integers(0, 30),                       # row_idx
        st.sampled_from(["", "7", "ab-1", "12", "pk-0001"]),
        st.sampled_from(["0", "0.5", "1.25", "1.25", "3", "-1"]),
    ),
    min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]),
)


def _frame(spark, rows):
    return spark.createDataFrame(
        [(f"/l/{s}.xlsx", s, r, k, k.upper(), f"d{k}", Decimal(p)) for s, r, k, p in rows], OFFERS
    )


def _best(df):
    return sorted(tuple(r) for r in O.best_offers(df).collect())


@settings(max_examples=25, deadline=None)
@given(offer_rows, st.integers(1, 7))
def test_best_offers_do_not_depend_on_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    assert _best(df.repartition(parts)) == _best(df.coalesce(1)) == _best(df.unionByName(df))


@settings(max_examples=25, deadline=None)
@given(offer_rows)
def test_no_offer_is_cheaper_than_its_winner(spark, rows):
    df = _frame(spark, rows)
    best = O.best_offers(df).select("item_key", F.col("price").alias("win"))
    assert df.join(best, "item_key").where(F.col("price") < F.col("win")).count() == 0


@settings(max_examples=25, deadline=None)
@given(offer_rows, st.integers(0, 4))
def test_merging_new_lists_equals_comparing_everything(spark, rows, split):
    df = _frame(spark, rows)
    old = df.where(F.col("source_ord") < split)
    new = df.where(F.col("source_ord") >= split)
    merged = O.merge_best_offers(O.best_offers(old), new)
    assert sorted(tuple(r) for r in merged.collect()) == _best(df)
