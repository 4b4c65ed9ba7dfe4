"""Reminders, photos of reports and habits after bets on rows made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from habitlake import schemas
from habitlake.plans.bets import habits_after_bets
from habitlake.plans.photos import match_report_photos
from habitlake.plans.reminders import week_of_reminders
from pyspark.sql import functions as F
from tests.conftest import bag
from tests.test_bets import sent, sheet, write

UTC = dt.timezone.utc


def test_reminders_of_a_week(spark):
    user = lambda name, days, times: (name, "c", "run", "", "", "", days, times, "")
    settings = spark.createDataFrame([
        user("a", '["Mon", "Пн", "Sun", "mon", null]', "['09:00', '09:00', '24:00', '9:00', '23:59']"),
        user("b", '["Wed"]', "[]"), user("c", "ND", '["09:00"]'), user(" ", '["Wed"]', '["09:00"]'), user(None, '["Wed"]', '["09:00"]'),
        user("d", '["Wed"]', '["00:00"]')], schemas.HABIT_DATA)
    got = week_of_reminders(settings, F.lit(dt.date(2024, 1, 3))).collect()  # a Wednesday
    at = lambda day, hour, minute: dt.datetime(2024, 1, day, hour, minute)
    assert bag(got) == bag([("a", at(8, 9, 0), "run"), ("a", at(8, 23, 59), "run"), ("a", at(7, 9, 0), "run"), ("a", at(7, 23, 59), "run"),
                            ("d", at(3, 0, 0), "run")])


def test_photos_go_to_the_next_report_of_their_sender(spark, tmp_path):
    at = lambda day, hour, minute=0, second=0, micro=0: dt.datetime(2024, 1, day, hour, minute, second, micro, tzinfo=UTC)
    photo = lambda update, user, time, file: (update, update, user, user, time, None, None, [("small", "s", 1, 1, 1), (file, "s", 9, 9, 9)])
    # User 1 sends a third of all photos: one a minute for two days, and reports at 10:30 and 10:31 on both.
    many = [photo(m, 1, at(1, 0) + dt.timedelta(minutes=m), f"f{m}") for m in range(2880)]
    few = [photo(5000, 2, at(1, 9, 0, 0, 999_999), "same second"), photo(5001, 2, at(1, 9, 0, 1), "later"), photo(5002, 2, at(9, 9), "after all"),
           photo(5003, 2, at(1, 8), None), (5004, 1, 2, 2, at(1, 8), None, None, [])]
    write(spark, tmp_path, "photo_messages", many + few + few[:1])
    write(spark, tmp_path, "reports_data", [
        *(sent("1", f"2024-01-0{d} 10:{m}:00", status) for d in (1, 2) for m in (30, 31) for status in ("waiting", "approved")),
        sent("2", "2024-01-01 09:00:00"), sent("2", "2024-01-05 00:00:00"), sent("2", "2024-01-05"), sent("3", "2024-01-05 00:00:00")])
    got = {(r.user_id, r.date): r.file_ids for r in match_report_photos(spark, str(tmp_path)).collect()}
    runs = {"2024-01-01 10:30:00": (0, 631), "2024-01-01 10:31:00": (631, 632), "2024-01-02 10:30:00": (632, 2071), "2024-01-02 10:31:00": (2071, 2072)}
    assert got == {("2", "2024-01-01 09:00:00"): ["same second"], ("2", "2024-01-05 00:00:00"): ["later"], ("3", "2024-01-05 00:00:00"): [],
                   **{("1", date): [f"f{m}" for m in range(*run)] for date, run in runs.items()}}


def test_habits_outlast_bets(spark, tmp_path):
    bet = lambda link, a, b, start, end: [sheet(user_id=u, pari_chat_link=link, time_pari_start=start, time_pari_end=end, habit_category=c)
                                          for u, c in ((a, " Sport"), (b, " "))]
    write(spark, tmp_path, "user_sheet", [
        *bet("two days", "a", "b", "2024-01-01 12:00:00", "2024-01-02 09:00:00"), *bet("one day", "a", "c", "2024-01-03 12:00:00", "2024-01-03 13:00:00"),
        *bet("back", "a", "b", "2024-01-03 12:00:00", "2024-01-03 11:00:00"), *bet("too late", "a", "b", "2024-01-03 12:00:00", "2024-01-05 11:00:00")])
    write(spark, tmp_path, "reports_data", [
        *(sent("a", f"2024-01-0{d} 10:00:00", "rejected") for d in (1, 1, 3, 4)), sent("b", "2024-01-02 10:00:00"), sent("z", "2024-01-06 10:00:00")])
    # a: 1 of 2 and 1 of 1 days during, 2 of 2 and 1 of 1 after; b: 1 of 2 and 0 of 2; c: never.
    assert bag(habits_after_bets(spark, str(tmp_path)).collect()) == bag([("sport", 2, 2 / 3, 1.0), (None, 2, 1 / 3, 0.0)])
