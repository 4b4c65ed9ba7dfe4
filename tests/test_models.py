"""Models beat a trivial guess on what they have not seen. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from habitlake import schemas
from habitlake.plans.models import forecast_days, habit_schedule_clusters, predicted_rejections, stopping_risks


def report(user: str, kind: str | None, day: dt.date, status: str, minute: int = 0) -> tuple:
    return (user, kind, f"{day} 10:{minute:02}:00", status, "ND", "ND")


def test_rejections_follow_users_and_kinds(spark):
    chance = random.Random(4)
    careless = {f"u{i}": i % 4 == 0 for i in range(60)}
    rows = []
    for n in range(6000):
        user = "u0" if n % 3 == 0 else f"u{chance.randrange(60)}"  # one user sends a third of all reports
        risk = 0.7 if careless[user] else 0.1
        rows.append(report(user, chance.choice(["photo", "text", None]), dt.date(2024, 1, 1) + dt.timedelta(n // 40),
                           "rejected" if chance.random() < risk else "approved", n % 60))
    got = predicted_rejections(spark.createDataFrame([*rows, *rows[:100], report("u1", "text", dt.date(2024, 1, 1), "waiting")], schemas.REPORTS_DATA)).collect()
    assert len(got) == len(set(rows))
    unseen, known = ([r for r in got if r.held_out == held] for held in (True, False))
    usual = sum(r.rejected for r in known) / len(known)
    loss = lambda p: -sum(math.log(p(r) if r.rejected else 1 - p(r)) for r in unseen) / len(unseen)
    assert 500 < len(unseen) < 2000 and loss(lambda r: r.p_rejected) < 0.85 * loss(lambda r: usual)


def test_users_who_fade_are_at_risk(spark):
    chance = random.Random(6)
    start, rows = dt.date(2024, 1, 1), []
    for i in range(300):
        stops = chance.randrange(60, 500)
        for d in range(280):
            if d < stops and chance.random() < (0.6 if d < stops - 28 else 0.1):
                rows += [report(f"u{i}", "text", start + dt.timedelta(d), "approved")] * (50 if i == 0 else 1)
    rows += [report("u1", "text", start + dt.timedelta(280), "approved"), report("", "text", dt.date(2030, 1, 1), "approved")]
    risks = lambda reports: {(r.period_start, r.user_id): r for r in stopping_risks(spark.createDataFrame(reports, schemas.REPORTS_DATA)).collect()}
    got = risks(rows)
    test, coming = start + dt.timedelta(253), start + dt.timedelta(281)
    judged = [r for (period, _), r in got.items() if period == test]
    assert {period for period, _ in got} == {test, coming} and len(judged) > 100
    assert all((r.stopped is None) == (period == coming) for (period, _), r in got.items())
    usual = sum(r.stopped for r in judged) / len(judged)
    assert sum((r.risk - r.stopped) ** 2 for r in judged) < 0.8 * sum((usual - r.stopped) ** 2 for r in judged)
    # What happens in the test period changes none of its risks.
    before = [r for r in rows if r[2] < f"{test}" or r[0] == ""]
    other = risks([*before, report("u2", "text", start + dt.timedelta(280), "approved")])
    assert all(abs(other[test, r.user_id].risk - r.risk) < 1e-5 for r in judged)


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], schemas.REPORTS_DATA)
    assert predicted_rejections(empty).collect() == [] and forecast_days(empty).collect() == [] and stopping_risks(empty).collect() == []
    alike = spark.createDataFrame([report("a", "text", dt.date(2024, 1, i), "approved") for i in range(1, 9)], schemas.REPORTS_DATA)
    assert predicted_rejections(alike).collect() == []


def test_forecast_knows_weekdays_and_growth(spark):
    chance = random.Random(8)
    start = dt.date(2024, 1, 1)
    counts = {("photo", start + dt.timedelta(d)): round((30 if d % 7 < 5 else 6) * (1 + d / 150) * chance.uniform(0.9, 1.1)) for d in range(140)}
    counts |= {(None, start + dt.timedelta(7 * w)): 4 for w in range(20)}
    past = [report(f"u{i}", kind, day, "approved", i % 60) for (kind, day), n in counts.items() if day < start + dt.timedelta(112) for i in range(n)]
    got = {(r.pari_report, r.day): r.expected_reports for r in forecast_days(spark.createDataFrame(past + past[:50], schemas.REPORTS_DATA)).collect()}
    # The last report was on a Sunday; four weeks of two kinds follow.
    assert set(got) == {(kind, start + dt.timedelta(d)) for kind in ("photo", None) for d in range(112, 140)}
    usual = Counter(kind for kind, *_ in [(p[1],) for p in past])["photo"] / 112
    miss = lambda guess: sum(abs(guess(key) - n) for key, n in counts.items() if key in got and key[0] == "photo")
    assert miss(got.get) < 0.5 * miss(lambda key: usual)
    assert all(got[None, start + dt.timedelta(d)] == (4 if d % 7 == 0 else 0) for d in range(112, 140))


def test_equal_schedules_share_a_cluster(spark, tmp_path):
    kinds = [('["Mon", "Wed"]', '["08:00"]'), ("['Сб', 'Вс']", '["21:30"]'), ('["Tue", "Thu", "Fri"]', '["13:00", "25:99"]')]
    rows = [(f"u{i}", *["x"] * 5, *kinds[i % 3], "1") for i in range(90)] + [("none", *["x"] * 5, "ND", "[]", "1"), ("", *["x"] * 5, *kinds[0], "1")]
    spark.createDataFrame(rows + rows[:9], schemas.HABIT_DATA).write.parquet(f"{tmp_path}/habit_data.parquet")
    got = {r.user_id: (r.cluster, tuple(r.typical)) for r in habit_schedule_clusters(spark, str(tmp_path), clusters=3).collect()}
    assert set(got) == {f"u{i}" for i in range(90)}
    assert [{got[f"u{i}"][1] for i in range(k, 90, 3)} for k in range(3)] == [{("Mon", "Wed", "08:00")}, {("Sat", "Sun", "20:00")}, {("Tue", "Thu", "Fri", "12:00")}]
