"""Exchange rates: the actual rate table and the rate each row calls for.

Rates are local-currency units per EUR, one row per currency and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.codes import uses_average_rate
from finclose.rules import Rules


def rate_table(fx_rates: DataFrame, first_period: dt.date, budget: str = "Budget") -> DataFrame:
    """Actual closing, average and opening rates from ``first_period`` on.

    Budget rows go (a null scenario stays). The opening rate is the closing rate
    of the same currency on 1 December of the previous year, looked up before
    earlier months are dropped; a repeated December gives one row per match.
    """
    actual = fx_rates.filter(~F.col("scenario").eqNullSafe(budget))
    current = actual.filter(F.col("period") >= F.lit(first_period)).select(
        "currency", "period",
        F.col("fx_rate_final").alias("rate_close"),
        F.col("fx_rate_avg").alias("rate_avg"),
        F.make_date(F.year("period") - 1, F.lit(12), F.lit(1)).alias("_opening_period"),
    )
    decembers = actual.filter(F.month("period") == 12).select(
        F.col("currency").alias("_currency"),
        F.col("period").alias("_opening_period"),
        F.col("fx_rate_final").alias("rate_open"),
    )
    joined = current.join(
        F.broadcast(decembers),
        (current["currency"] == decembers["_currency"])
        & (current["_opening_period"] == decembers["_opening_period"]),
        "left",
    )
    return joined.select("currency", "period", "rate_close", "rate_avg", "rate_open")


def flow_rate(flow: Column, rate_open: Column, rate_avg: Column, rules: Rules) -> Column:
    """The rate a flow calls for: opening on the opening flow, 0 on the flow
    without local amount, else average."""
    return (
        F.when(flow == rules.opening_flow, rate_open)
        .when(flow == rules.no_rate_flow, F.lit(0.0))
        .otherwise(rate_avg)
    )


def month_rate(account: Column, rate_avg: Column, rate_close: Column) -> Column:
    """The rate a balance is restated at in a month: average for result and
    unmapped accounts, closing otherwise."""
    return F.when(uses_average_rate(account), rate_avg).otherwise(rate_close)


def divide_by_rate(amount: Column, rate: Column) -> Column:
    """Amount divided by a rate as double; null without a rate or for rate 0."""
    return F.when(rate != 0, amount.cast("double") / rate)
