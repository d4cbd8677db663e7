"""Warnings of acute kidney injury: rises, corrections, exact limits, restarts and repeated rows."""

import datetime as dt
import os
from caresight.sources.schemas import LAB_RESULTS
from caresight.streaming import kidney


def made_up_report(result, hour, value, reported=None, stay=1):
    """A lab report made up for the test: collected and reported so many hours after the start of a day."""
    start = dt.datetime(2024, 1, 1)
    at = {"collected_at": start + dt.timedelta(hours=hour), "reported_at": start + dt.timedelta(hours=hour + 1 if reported is None else reported)}
    row = {"result_id": result, "encounter_id": stay, "patient_id": 1, "test_code": "L-CREA", "value_text": value, "unit": "mg/dL", "status": "final", **at}
    return tuple(row[f.name] for f in LAB_RESULTS)


def alerts_of(spark, rows):
    reports = kidney.creatinine_reports(spark.createDataFrame(rows, LAB_RESULTS))
    return {(r.result_id, r.value, r.lowest_48h, r.lowest_7d) for r in kidney.kidney_alerts(reports, reports).collect()}


def test_limits_are_exact_and_spans_include_their_end(spark):
    rise = [made_up_report(1, 0, "0.8"), made_up_report(2, 48, " 1.1 ")]
    assert alerts_of(spark, rise) == {(2, 1.1, 0.8, 0.8)}
    assert alerts_of(spark, [made_up_report(1, 0, "0.8"), made_up_report(2, 49, "1.1")]) == set()
    assert alerts_of(spark, [made_up_report(1, 0, "0.8"), made_up_report(2, 168, "1.2")]) == {(2, 1.2, None, 0.8)}
    assert alerts_of(spark, [made_up_report(1, 0, "0.8"), made_up_report(2, 169, "1.2")]) == set()
    assert alerts_of(spark, [made_up_report(1, 0, "0.8"), made_up_report(2, 5, "2", stay=2)]) == set()
    assert alerts_of(spark, [made_up_report(1, 0, "<0.8"), made_up_report(2, 5, "0"), made_up_report(3, 6, "9")]) == set()


def test_the_version_known_at_the_time_counts(spark):
    corrected_before = [made_up_report(1, 0, "0.5"), made_up_report(1, 0, "1.9", reported=5), made_up_report(2, 10, "2.0")]
    assert alerts_of(spark, corrected_before) == set()
    corrected_after = [made_up_report(1, 0, "0.5"), made_up_report(1, 0, "1.9", reported=20), made_up_report(2, 10, "2.0")]
    assert alerts_of(spark, corrected_after) == {(2, 2.0, 0.5, 0.5)}
