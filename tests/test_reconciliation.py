"""The monthly audit of stored donations, on hand-worked rows."""

import datetime as dt
from decimal import Decimal

from patitas.plans.donations import reconcile


def test_reconciliation_counts_missing_differing_and_repeated_rows(spark):
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    source = [("same", jan, Decimal(10)), ("moved", jan, Decimal(5)), ("lost", jan, Decimal(7)), ("bare", None, None), ("gone", None, None)]
    stored = [("same", jan, Decimal(10)), ("same", jan, Decimal(10)), ("moved", feb, Decimal(5)), ("bare", None, None)]
    got = reconcile(
        spark.createDataFrame(source, "donation_key string, donation_date date, donation_amount decimal(10,2)"),
        spark.createDataFrame(stored, "donation_key string, fecha_key date, importe decimal(10,2)"),
    )
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        dt.date(2024, 1, 1): (3, 22, 2, 20, 1, 7, 1),
        dt.date(2024, 2, 1): (0, 0, 1, 5, 0, 0, 0),
        None: (2, 0, 1, 0, 1, 0, 0),
    }
