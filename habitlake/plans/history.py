"""Earlier and present states rebuilt from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitlake import schemas
from habitlake.operators.changes import (INTEGER_TYPES, NUMERIC_TYPES, decode_rows, field, field_type, image_types_ok,
                                         is_object, key_of, lsn_of, malformed, op_of, topic_of)
from habitlake.operators.sequence import in_stretches, with_neighbour
from habitlake.plans.common import table
from habitlake.session import run_dir

REPEATS_AT_ONCE = 10_000


# --- a table without a key ------------------------------------------------------------------

def _image(x: Column, side: str, columns: list[str]) -> Column:
    return F.struct(*(field(x, f"{side}.{c}", "string").alias(c) for c in columns))


def restored_rows(messages: DataFrame, schema: StructType, until_ms: int | None = None) -> DataFrame:
    """The rows of a keyless text table after the changes in ``messages``, in any order.

    The table is a bag: reads, inserts and updates add a copy of their after-image, updates
    and deletes remove one of their before-image. Equal messages are one change. Tombstones
    and messages that do not decode are skipped. With ``until_ms`` only changes committed
    at or before that time in milliseconds count.
    """
    columns = schema.fieldNames()

    def fields(x: Column) -> dict[str, Column]:
        return {"added": F.when(op_of(x).isin("r", "c", "u"), _image(x, "after", columns)),
                "removed": F.when(op_of(x).isin("u", "d"), _image(x, "before", columns))}

    def keep(x: Column) -> Column:
        sound = is_object(x) & op_of(x).isin("r", "c", "u", "d")
        for side in ("before", "after"):
            sound = sound & image_types_ok(x, schema, side)
        if until_ms is not None:
            kind = field_type(x, "source.ts_ms")
            sound = sound & (kind.isin(NUMERIC_TYPES) | kind.startswith("DECIMAL")) & (field(x, "source.ts_ms", "double") <= until_ms)
        return F.coalesce(sound, F.lit(False))

    changes = decode_rows(messages.select("msg_value").where("msg_value IS NOT NULL").distinct(), [], fields, keep)
    both = F.array(F.struct(F.col("added").alias("image"), F.lit(1).alias("copies")),
                   F.struct(F.col("removed").alias("image"), F.lit(-1).alias("copies")))
    left = (changes.select(F.inline(both)).where("image IS NOT NULL").groupBy("image").agg(F.sum("copies").alias("copies"))
            .where("copies > 0"))
    # Two steps, so that no array holds all repeats of a row.
    runs = left.select("image", "copies", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(REPEATS_AT_ONCE))).alias("done"))
    return (runs.select("image", F.explode(F.sequence(F.lit(1), F.least(F.lit(REPEATS_AT_ONCE), F.col("copies") - F.col("done")))))
            .select("image.*"))


def restore_reports_table(spark: SparkSession, sf_dir: str, until_ms: int | None = None) -> DataFrame:
    """Write the operational reports table as the change feed leaves it and read it back.

    ``until_ms`` restores the state at that commit time instead of the present one.
    """
    messages = table(spark, sf_dir, "change_feed").where(F.col("topic") == topic_of("reports_data"))
    path = run_dir(spark, "restored-reports")
    restored_rows(messages, schemas.REPORTS_DATA, until_ms).write.parquet(path)
    return spark.read.schema(schemas.REPORTS_DATA).parquet(path)


def _duck_image(side: str) -> str:
    return ", ".join(f"json_extract_string(j, '$.\"{side}.{c}\"') AS {c}" for c in schemas.REPORT_COLUMNS)


_DUCK_TEXT = " AND ".join(f"coalesce(json_type(j, '$.\"{side}.{c}\"'), 'NULL') IN ('VARCHAR', 'NULL')"
                          for side in ("before", "after") for c in schemas.REPORT_COLUMNS)
RESTORED_REPORTS_SQL = f"""
WITH m AS (SELECT DISTINCT msg_value FROM change_feed WHERE topic = '{topic_of("reports_data")}'),
v AS (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM m),
c AS (SELECT j, json_extract_string(j, '$.op') AS op FROM v WHERE json_type(j) = 'OBJECT' AND {_DUCK_TEXT}),
i AS (SELECT 1 AS copies, {_duck_image("after")} FROM c WHERE op IN ('r', 'c', 'u')
      UNION ALL SELECT -1, {_duck_image("before")} FROM c WHERE op IN ('u', 'd')),
s AS (SELECT {", ".join(schemas.REPORT_COLUMNS)}, sum(copies) AS copies FROM i GROUP BY ALL HAVING sum(copies) > 0)
SELECT {", ".join(schemas.REPORT_COLUMNS)} FROM (SELECT *, unnest(range(CAST(copies AS BIGINT))) FROM s)
"""


# --- settings over time ---------------------------------------------------------------------

def setting_changes(messages: DataFrame) -> DataFrame:
    """Decodable habit messages as ``user_id``, ``settings`` (NULL after a deletion), ``ts_ms`` and their order."""
    columns = schemas.HABIT_COLUMNS[1:]

    def committed(x: Column) -> Column:
        return F.when(field_type(x, "source.ts_ms").isin(INTEGER_TYPES), field(x, "source.ts_ms", "bigint"))

    def fields(x: Column) -> dict[str, Column]:
        kept = ~op_of(x).eqNullSafe("d")
        return {"user_id": key_of(x), "settings": F.when(kept, _image(x, "after", columns)), "ts_ms": committed(x), "lsn": lsn_of(x)}

    def keep(x: Column) -> Column:
        return ~malformed(F.col("msg_value"), x, schemas.HABIT_DATA) & key_of(x).isNotNull() & committed(x).isNotNull()

    return decode_rows(messages.where("msg_value IS NOT NULL"), ["kafka_offset"], fields, keep)


def setting_periods(changes: DataFrame) -> DataFrame:
    """One row per user and period of unchanged settings, with the commit times that bound it.

    Messages follow the source's log position, then their offset. Those that leave the
    settings as they were start no period; a deletion ends one. The period in force has no end.
    """
    keys, order = ["user_id"], ["lsn", "kafka_offset"]
    dealt = in_stretches(changes, keys, order)
    before = with_neighbour(dealt, keys, order, F.col("settings"), "before", -1)
    turns = before.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("settings")))
    bounded = with_neighbour(turns, keys, order, F.col("ts_ms"), "after", 1)
    return bounded.where("settings IS NOT NULL").select(
        "user_id", "settings.*", F.col("ts_ms").alias("valid_from_ms"), F.col("after.value").alias("valid_to_ms"))


def habit_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each user's habit settings and the time it was in force."""
    return setting_periods(setting_changes(table(spark, sf_dir, "change_feed").where(F.col("topic") == topic_of("habit_data"))))


_DUCK_SETTINGS = ", ".join(f"{c} := json_extract_string(j, '$.\"after.{c}\"')" for c in schemas.HABIT_COLUMNS[1:])
_DUCK_HABIT_TEXT = " AND ".join(f"coalesce(json_type(j, '$.\"after.{c}\"'), 'NULL') IN ('VARCHAR', 'NULL')" for c in schemas.HABIT_COLUMNS)
HABIT_PERIODS_SQL = f"""
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, CASE WHEN json_valid(msg_value) THEN msg_value END AS j
           FROM change_feed WHERE topic = '{topic_of("habit_data")}'),
c AS (SELECT CASE WHEN json_extract_string(j, '$.op') = 'd' THEN json_extract_string(j, '$."before.user_id"')
                  ELSE json_extract_string(j, '$."after.user_id"') END AS user_id,
             CASE WHEN json_extract_string(j, '$.op') IS DISTINCT FROM 'd' THEN struct_pack({_DUCK_SETTINGS}) END AS s,
             CASE WHEN json_type(j, '$."source.lsn"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."source.lsn"') AS BIGINT) END AS lsn,
             CASE WHEN json_type(j, '$."source.ts_ms"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."source.ts_ms"') AS BIGINT) END AS ts_ms,
             kafka_offset
      FROM m WHERE json_type(j) = 'OBJECT' AND {_DUCK_HABIT_TEXT}),
k AS (SELECT *, lag(s) OVER w AS before, row_number() OVER w AS n FROM c WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY lsn NULLS FIRST, kafka_offset)),
t AS (SELECT *, lead(ts_ms) OVER (PARTITION BY user_id ORDER BY n) AS valid_to_ms FROM k
      WHERE n = 1 OR s IS DISTINCT FROM before)
SELECT user_id, {", ".join(f"s.{c}" for c in schemas.HABIT_COLUMNS[1:])}, ts_ms AS valid_from_ms, valid_to_ms
FROM t WHERE s IS NOT NULL
"""
