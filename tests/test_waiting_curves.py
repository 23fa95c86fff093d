"""Waiting curves on hand-worked stays, with ties and open stays."""

import datetime as dt

import pytest

from patitas.plans.movements import waiting_curves


def test_hand_worked_curve(spark):
    start = dt.datetime(2026, 1, 1, 9)
    stays = [("cat", start, 5, True), ("cat", start, 5, True), ("cat", start, 5, False), ("cat", start, 9, True), ("cat", start, None, False),
             ("dog", start, 3, False), ("owl", start, 4, True), (None, start, 1, True), ("cat", None, None, False)]
    table = spark.createDataFrame(stays, "kind string, intake_at timestamp_ntz, stay_days int, adopted boolean")
    rows = {(r.kind, r.days): (r.at_risk, r.adoptions, r.still_waiting) for r in waiting_curves(table, ["kind"], dt.date(2026, 1, 11)).collect()}
    assert rows == {
        ("cat", 5): (5, 2, pytest.approx(3 / 5)), ("cat", 9): (2, 1, pytest.approx(3 / 10)),
        ("owl", 4): (1, 1, 0.0), (None, 1): (1, 1, 0.0),
    }
