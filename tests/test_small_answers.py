"""Jobs on a few rows made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from habitlake import schemas
from habitlake.plans import reports
from tests.conftest import bag


def test_silent_months_of_a_cohort_show_zero(spark, tmp_path):
    people = [("a", "A", 20, "m", "a", "2024-01-05"), ("b", "B", 20, "m", "b", "2024-01-09"),
              ("c", "C", 20, "m", "c", "2024-03-01")]
    sent = lambda user, day: (user, "photo", f"{day} 10:00:00", "approved", "ND", day)
    days = [sent("a", "2023-12-31"), sent("a", "2024-01-10"), sent("a", "2024-03-10"), sent("b", "2024-03-11")]
    spark.createDataFrame(people, schemas.PERS_DATA).write.parquet(f"{tmp_path}/pers_data.parquet")
    spark.createDataFrame(days, schemas.REPORTS_DATA).write.parquet(f"{tmp_path}/reports_data.parquet")
    assert bag(reports.cohort_retention(spark, str(tmp_path)).collect()) == bag([
        ("2024-01", "2024-01", 2, 1, 0.5), ("2024-01", "2024-02", 2, 0, 0.0), ("2024-01", "2024-03", 2, 2, 1.0),
        ("2024-03", "2024-03", 1, 0, 0.0)])
