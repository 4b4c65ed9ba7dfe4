"""One declared schema per entity, and the column groups and limits derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


PERS_COLUMNS = ["user_id", "name", "age", "sex", "username", "date_registration"]
HABIT_COLUMNS = ["user_id", "habit_category", "habit_choice", "habit_frequency", "habit_report",
                 "habit_mate_sex", "habit_notification_day", "habit_notification_time", "habit_week"]
REPORT_COLUMNS = ["user_id", "pari_report", "date", "status", "reason", "date_waiting"]
PARI_COLUMNS = ["user_id", "mate_id", "pari_chat_link", "pari_reports", "time_find_start",
                "time_pari_start", "time_pari_end"]

# The users sheet of a workbook export: every cell is text, tagged with the workbook name.
USER_SHEET_COLUMNS = (["source_file"] + PERS_COLUMNS + HABIT_COLUMNS[1:] + PARI_COLUMNS[1:])
USER_SHEET = _strings(USER_SHEET_COLUMNS)

PERS_DATA = T.StructType([T.StructField(n, L if n == "age" else S) for n in PERS_COLUMNS])
HABIT_DATA = _strings(HABIT_COLUMNS)
REPORTS_DATA = _strings(REPORT_COLUMNS)
PARI_DATA = _strings(PARI_COLUMNS)

# Replicated tables by name, as their change topics are named.
REPLICATED = {"pers_data": PERS_DATA, "habit_data": HABIT_DATA, "reports_data": REPORTS_DATA}

# Column lengths of the operational tables; columns not listed are unbounded text.
PERS_MAX_LENGTHS = {"user_id": 20, "name": 20, "sex": 15, "username": 30, "date_registration": 20}
HABIT_MAX_LENGTHS = {"user_id": 20}
REPORTS_MAX_LENGTHS = {"user_id": 20}

CHANGE_FEED = T.StructType([
    T.StructField("topic", S),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", L),
    T.StructField("msg_value", S),
    T.StructField("msg_timestamp", T.TimestampType()),
])

PHOTO_SIZE = T.StructType([
    T.StructField("file_id", S),
    T.StructField("file_unique_id", S),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("file_size", L),
])

PHOTO_MESSAGES = T.StructType([
    T.StructField("update_id", L),
    T.StructField("message_id", L),
    T.StructField("chat_id", L),
    T.StructField("from_id", L),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("text", S),
    T.StructField("caption", S),
    T.StructField("photo", T.ArrayType(PHOTO_SIZE)),
])

PHOTO_FILES = T.StructType([
    T.StructField("file_id", S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

REPORT_REVIEWS = T.StructType([
    T.StructField("report_id", L),
    T.StructField("user_id", S),
    T.StructField("pari_report", S),
    T.StructField("status", S),
    T.StructField("changed_at", T.TimestampType()),
])

OBJECTS = T.StructType([
    T.StructField("bucket", S),
    T.StructField("object_key", S),
    T.StructField("size", L),
    T.StructField("content", T.BinaryType()),
])

TABLES = {
    "user_sheet": USER_SHEET,
    "pers_data": PERS_DATA,
    "habit_data": HABIT_DATA,
    "reports_data": REPORTS_DATA,
    "change_feed": CHANGE_FEED,
    "photo_messages": PHOTO_MESSAGES,
    "photo_files": PHOTO_FILES,
    "report_reviews": REPORT_REVIEWS,
}
