"""Invariants of the signed-sum operators on generated rows."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from finclose.operators.contributions import third_party_contributions, ytd_movements

MONTHS = [dt.date(2024, m, 1) for m in range(1, 13)]

ytd_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(MONTHS[:6]),
              st.integers(min_value=-10_000, max_value=10_000)),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(ytd_rows)
def test_running_sum_of_movements_is_ytd(spark, rows):
    df = spark.createDataFrame(rows, "key string, period date, amount long")
    ytd = df.groupBy("key", "period").agg(F.sum("amount").alias("amount"))
    last = MONTHS[5]
    moved = ytd_movements(ytd, F.lit(last)).groupBy("key", "period").agg(F.sum("amount").alias("m"))
    movements = {(r.key, r.period): r.m for r in moved.collect()}
    balances = {(r.key, r.period): r.amount for r in ytd.collect()}
    for key in {k for k, _ in balances}:
        running = 0
        for month in MONTHS[:6]:
            running += movements.get((key, month), 0)
            assert running == balances.get((key, month), 0)


partner_rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2"]), st.sampled_from(["", "P1", "P2"]),
              st.integers(min_value=-1000, max_value=1000)),
    min_size=1, max_size=20,
)


@settings(max_examples=15, deadline=None)
@given(partner_rows)
def test_partners_add_up_to_the_total(spark, rows):
    df = spark.createDataFrame(rows, "key string, partner string, amount long")
    split = third_party_contributions(df, "partner", "amount", "S9999").groupBy("key").agg(
        F.sum("amount").alias("all")
    )
    totals = {}
    for key, partner, amount in rows:
        if partner == "":
            totals[key] = totals.get(key, 0) + amount
    for r in split.collect():
        assert r["all"] == totals.get(r.key, 0)
