"""Bets, schedules and reviews on rows made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from habitlake import schemas
from habitlake.plans import bets, moderation
from tests.conftest import bag


def write(spark, folder, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def sheet(**cells) -> tuple:
    return tuple({"source_file": "a.xlsx", **cells}.get(c) for c in schemas.USER_SHEET_COLUMNS)


def sent(user: str, time: str, status: str = "approved") -> tuple:
    return (user, "photo", time, status, "ND", "ND")


def test_bets_of_a_user_with_a_third_of_all_reports(spark, tmp_path):
    bet = lambda link, a, b, start, end: [sheet(user_id=a, pari_chat_link=link, time_pari_start=start),
                                          sheet(user_id=f" {b}", pari_chat_link=link, time_pari_start="ND", time_pari_end=end)]
    rows = [*bet("days", "hot", "b", "2024-01-02 12:00:00", "2024-01-05 09:00:00"), *bet("hour", "b", "hot", "2024-01-03 11:00:00", "2024-01-03 11:30:00"),
            *bet("gap", "b", "hot", "2024-01-03 12:00:01", "2024-01-03 12:00:02"), *bet("none", "x", "y", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
            *bet("open", "b", "hot", "2024-01-01 00:00:00", None), *bet("unreal", "b", "hot", "2024-01-01 00:00:00", "2024-02-30 00:00:00"),
            *bet("", "b", "hot", "2024-01-01 00:00:00", "2024-02-01 00:00:00"), *bet("alone", "b", "b", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
            *bet("three", "b", "hot", "2024-01-01 00:00:00", "2024-02-01 00:00:00"), sheet(user_id="c", pari_chat_link="three"),
            *bet("back", "b", "hot", "2024-01-05 00:00:00", "2024-01-01 00:00:00")]
    reports = [sent("hot", f"2024-01-0{d} {h:02}:{m:02}:00") for d in range(1, 7) for h in range(24) for m in (0, 15, 45)]
    reports += [sent("b", "2024-01-02 11:59:59"), sent("b", "2024-01-03 11:30:00"), sent("b", "2024-01-03 11:30:00"), sent("b", "2024-01-05 09:00:00"),
                sent("b", "2024-01-04 10:00:00", "waiting"), sent("b", "2024-01-04"), *(sent(f"u{i}", "2024-01-02 13:00:00") for i in range(800))]
    write(spark, tmp_path, "user_sheet", rows)
    write(spark, tmp_path, "reports_data", reports)
    got = {r.pari_chat_link: (r.user_a, r.user_b, r.days_a, r.days_b, r.winner) for r in bets.settle_bets(spark, str(tmp_path)).collect()}
    assert got == {"days": ("b", "hot", 2, 4, "hot"), "hour": ("b", "hot", 1, 1, None), "gap": ("b", "hot", 0, 0, None),
                   "none": ("x", "y", 0, 0, None), "back": ("b", "hot", 0, 0, None)}


def test_due_days_of_a_schedule(spark, tmp_path):
    write(spark, tmp_path, "user_sheet", [
        sheet(user_id=" a", habit_notification_day="['Mon', 'Ср', 'mon', 'Mon']"), sheet(user_id="b", habit_notification_day='["Sun"]'),
        sheet(user_id="c", habit_notification_day="ND"), sheet(user_id="silent", habit_notification_day="['Mon']"),
        sheet(user_id="late", habit_notification_day="['Mon']")])
    # 2024-01-01 was a Monday.
    write(spark, tmp_path, "reports_data", [
        sent("a", "2024-01-01 10:00:00"), sent("a", "2024-01-02 10:00:00", "deleted"), sent("a", "2024-01-10 10:00:00"), sent("a", "2024-01-10 11:00:00"),
        sent("b", "2024-01-02 10:00:00"), sent("c", "2024-01-02 10:00:00"), sent("late", "2024-01-16 10:00:00"), sent("other", "2024-01-17 10:00:00"),
        sent("other", "2024-13-17 10:00:00")])
    assert bag(bets.schedule_adherence(spark, str(tmp_path)).collect()) == bag([
        ("a", 6, 2, 2 / 6, dt.date(2024, 1, 10)), ("b", 2, 0, 0.0, None)])


def test_reviews_of_unordered_rows(spark, tmp_path):
    at = lambda minute, second=0: dt.datetime(2024, 1, 1, 10 + minute // 60, minute % 60, second, tzinfo=dt.timezone.utc)
    log = [(1, "u", None, "approved", at(10)), (1, "u", "photo", "waiting", at(0)), (2, "u", "photo", "waiting", at(5)), (2, "u", "photo", "rejected", at(6)),
           (2, "u", "photo", "waiting", at(7)), (2, "u", "photo", "approved", at(65)), (3, "u", "photo", "waiting", at(70)),
           (4, "u", None, "waiting", at(61)), (4, "u", None, "deleted", at(60, 59).replace(microsecond=500_000)), (5, "u", "text", "approved", at(1)),
           (6, "u", "voice", "waiting", at(1)), (6, "u", "voice", "expired", at(2))]
    write(spark, tmp_path, "report_reviews", log + log[:4])
    assert bag(moderation.review_latency(spark, str(tmp_path)).collect()) == bag([
        ("photo", 2, 1, 600, 3600, 3600), (None, 1, 0, -1, -1, -1), ("voice", 0, 1, None, None, None)])
    hours = [tuple(r)[1:] for r in moderation.review_backlog_hourly(spark, str(tmp_path)).orderBy("hour").collect()]
    assert hours == [(3, 1, 2), (2, 2, 2)]
