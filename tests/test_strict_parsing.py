"""Values that must fail staging, and be quarantined with their reason."""

import pytest
from pyspark.sql import functions as F

from patitas.plans.staging import donation_problems, stage_donations

GOOD = "2021-03-01 10:00:00"


@pytest.mark.parametrize(
    "stamp, budget, problem",
    [
        ("2021", "1", "bad_timestamp"),
        ("2021-03-01 10:00:00+02:00", "1", "bad_timestamp"),
        (GOOD, "true", "bad_budget"),
        (GOOD, '"500"', "bad_budget"),
        (GOOD, "500", None),
        (GOOD, "null", None),
    ],
)
def test_donation(spark, stamp, budget, problem):
    payload = '{"importe": "5€", "campaign": {"campaign_id": "C", "budget": %s}}' % budget  # made up for the test
    row = spark.createDataFrame([("T", stamp, payload)], "transaction_id string, event_timestamp string, payload_donacion string")
    row = row.withColumn("_loaded_at", F.lit(GOOD).cast("timestamp_ntz"))
    assert [r.problem for r in donation_problems(row).collect()] == ([problem] if problem else [])
    if problem:
        with pytest.raises(Exception):
            stage_donations(row).collect()
    else:
        assert stage_donations(row).count() == 1


# Payloads made up for the test.
@pytest.mark.parametrize(
    "payload, amount, budget, problem",
    [
        ("\t\r\n", None, None, "bad_json"),
        (" ", None, None, "bad_json"),
        ('{"importe": "\\t25,50€\\n"}', "25.50", None, None),
        ('{"importe": "5", "campaign": {"budget": 123456789012}}', "5.00", None, None),
        ('{"importe": "5", "campaign": {"budget": 1e30}}', "5.00", None, None),
        ('{"importe": "5", "campaign": {"budget": 99999999.99}}', "5.00", "99999999.99", None),
    ],
)
def test_blank_payloads_and_large_budgets_load(spark, payload, amount, budget, problem):
    row = spark.createDataFrame([("T", GOOD, payload)], "transaction_id string, event_timestamp string, payload_donacion string")
    row = row.withColumn("_loaded_at", F.lit(GOOD).cast("timestamp_ntz"))
    staged = stage_donations(row).first()
    text = lambda x: None if x is None else str(x)
    assert (text(staged.donation_amount), text(staged.campaign_budget)) == (amount, budget)
    assert [r.problem for r in donation_problems(row).collect()] == ([problem] if problem else [])
