"""Predictive reports meet their held-out quality bars."""

import os

import pytest
from pyspark.sql import functions as F

from patitas import jobs
from patitas.plans import models


@pytest.fixture(scope="module")
def wh(spark, medium):
    return jobs._wh(spark, medium)


def test_adoption_time_beats_median(wh, scratch):
    out, m = models.adoption_time(wh.stays, wh.dim_animals, os.path.join(scratch, "a"))
    assert m["heldout_mae_model"] <= 0.95 * m["heldout_mae_median"]
    assert out.filter(F.col("predicted_days") < 0).isEmpty()
    open_stays = wh.stays.filter(F.col("exit_at").isNull()).count()
    assert out.count() == open_stays == out.select("intake_key").distinct().count()


def test_stagnation_risk_auc(wh, scratch):
    out, m = models.stagnation_risk(wh.stays, wh.dim_animals, jobs.AS_OF, os.path.join(scratch, "b"))
    assert m["heldout_auc"] >= 0.6
    assert out.filter((F.col("risk") < 0) | (F.col("risk") > 1)).isEmpty()


def test_donor_lapse_auc(wh, scratch):
    out, m = models.donor_lapse(wh.current_donations, wh.dim_users, jobs.LAPSE_CUTOFF, jobs.PERIOD_END, os.path.join(scratch, "c"))
    assert m["heldout_auc"] >= 0.6
    assert out.filter((F.col("lapse_probability") < 0) | (F.col("lapse_probability") > 1)).isEmpty()
    assert out.filter(F.col("usuario_key") == "-1").isEmpty()
