"""Change events: capture from snapshots, message encoding and decoding, current state.

Change messages are flat JSON objects whose keys are literally ``after.<column>``,
``before.<column>``, ``source.<field>`` and ``op``. Decoding parses each value once
into a VARIANT and reads typed fields from it, all inside the JVM; the JSON
type of each field is checked so a wrong type is rejected, not silently cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitlake.functions.columns import encode_json

TOPIC_PREFIX = "postgres.public"
KEY = ["topic", "kafka_partition", "kafka_offset"]
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
NUMERIC_TYPES = INTEGER_TYPES + ["DOUBLE", "FLOAT"]


def topic_of(table: str, prefix: str = TOPIC_PREFIX) -> str:
    """The change topic of a table: ``<prefix>.<table>``."""
    return f"{prefix}.{table}"


# --- capture --------------------------------------------------------------------------------

def capture_changes(snapshots: DataFrame, snapshot_col: str, key: Column, image_cols: list[str],
                    first_op: str = "r") -> DataFrame:
    """Change events between consecutive snapshots (ordered by ``snapshot_col``).

    Exact repeats within a snapshot count once. The first snapshot's rows are
    ``first_op`` reads. For each later snapshot E against the previous P: a key
    only in E inserts ('c'), only in P deletes ('d'), one row on each side with
    different images updates ('u'). A key with several distinct rows on a side
    is compared as a bag: unmatched rows of E insert, unmatched rows of P delete.

    Each distinct row is emitted as a current row and as a previous row of the
    next snapshot from a single scan. Matching images and per-key side counts are
    aggregations, joined back on (snapshot, key), so no task holds all rows of a
    key. ``snapshot_no`` counts the snapshots from 1 and orders the events.
    """
    image = F.struct(*[F.col(c) for c in image_cols])
    rows = snapshots.select(F.col(snapshot_col).alias("snap"), key.alias("key"), image.alias("img")).distinct()
    order = Window.orderBy("snap")
    snaps = (rows.select("snap").distinct()
             .select("snap", F.lead("snap").over(order).alias("next_snap"),
                     F.row_number().over(order).alias("snap_no")))
    # Each distinct row appears as a current row of its snapshot and as a previous row
    # of the next snapshot, from a single scan.
    sides = F.array(
        F.struct(F.col("snap").alias("at"), F.lit("E").alias("side"), F.col("snap_no").alias("no")),
        F.struct(F.col("next_snap").alias("at"), F.lit("P").alias("side"), (F.col("snap_no") + 1).alias("no")))
    both = (rows.join(snaps, "snap")
            .select("key", "img", F.explode(sides).alias("s"))
            .where(F.col("s.at").isNotNull())
            .select(F.col("s.at").alias("snap"), "key", "img", F.col("s.no").alias("snap_no"),
                    F.col("s.side").alias("side")))
    both = both.withColumn("img_json", F.to_json("img", {"ignoreNullFields": "false"}))
    # Per image: is it on both sides (no event) or on one side only?
    per_image = (both.groupBy("snap", "key", "img_json")
                 .agg(F.count(F.lit(1)).alias("sides"), F.first("img").alias("img"),
                      F.first("side").alias("side"))
                 .where(F.col("sides") == 1).drop("sides", "img_json"))
    # Per key: how many distinct rows on each side, whether this is the first snapshot,
    # and the previous image (used only when each side has exactly one row). These
    # aggregations combine map-side, so a key with very many rows stays cheap.
    per_key = both.groupBy("snap", "key").agg(
        F.count(F.when(F.col("side") == "E", 1)).alias("n_e"),
        F.count(F.when(F.col("side") == "P", 1)).alias("n_p"),
        F.max("snap_no").alias("snapshot_no"),
        F.max_by("img", F.col("side") == "P").alias("prev_img"))
    # A key of its own makes Spark shuffle the counts again, so a hot key's join can be split.
    per_key = per_key.withColumn("key", F.concat("key", F.lit("")))
    unmatched = per_image.drop("snap_no").join(per_key, ["snap", "key"])
    single = (F.col("n_e") == 1) & (F.col("n_p") == 1)
    null_img = F.lit(None).cast(rows.schema["img"].dataType)
    events = unmatched.select(
        F.col("snap").alias(snapshot_col),
        F.when(F.col("snapshot_no") == 1, F.lit(first_op))
         .when(single & (F.col("side") == "E"), F.lit("u"))
         .when(single, F.lit(None))
         .when(F.col("side") == "E", F.lit("c"))
         .otherwise(F.lit("d")).alias("op"),
        F.col("key").alias("user_id"),
        F.when(F.col("side") == "P", F.col("img")).when(single, F.col("prev_img")).otherwise(null_img).alias("before"),
        F.when(F.col("side") == "E", F.col("img")).otherwise(null_img).alias("after"),
        "snapshot_no")
    return events.where(F.col("op").isNotNull())


def change_events(old: DataFrame, new: DataFrame, key: str | None, image_cols: list[str]) -> DataFrame:
    """Net change events from snapshot ``old`` to snapshot ``new``: inserts, updates and
    deletes with full before and after images (no read events).

    Without a key, rows are compared as bags: rows only in ``new`` are inserts and rows
    only in ``old`` are deletes, so an update shows as a delete plus an insert.
    """
    if key is None:
        image = F.struct(*[F.col(c) for c in image_cols])
        old_rows, new_rows = old.select(*image_cols), new.select(*image_cols)
        null_img = F.lit(None).cast(old_rows.select(image.alias("i")).schema["i"].dataType)
        inserts = new_rows.exceptAll(old_rows).select(F.lit("c").alias("op"), null_img.alias("before"),
                                                      image.alias("after"))
        deletes = old_rows.exceptAll(new_rows).select(F.lit("d").alias("op"), image.alias("before"),
                                                      null_img.alias("after"))
        return inserts.unionByName(deletes)
    tagged = (old.select(F.lit(0).alias("_snapshot"), *image_cols)
              .unionByName(new.select(F.lit(1).alias("_snapshot"), *image_cols)))
    events = capture_changes(tagged, "_snapshot", F.col(key), image_cols)
    return events.where(F.col("_snapshot") == 1).drop("_snapshot", "snapshot_no")


def apply_events(events: DataFrame, snapshot_col: str, until: str) -> DataFrame:
    """Replay events up to snapshot ``until`` onto an empty table: the rows they leave."""
    upto = events.where(F.col(snapshot_col) <= until)
    added = upto.where(F.col("after").isNotNull()).select(snapshot_col, "user_id", F.col("after").alias("img"))
    removed = upto.where(F.col("before").isNotNull()).select(snapshot_col, "user_id", F.col("before").alias("img"))
    net = (added.withColumn("w", F.lit(1)).unionByName(removed.withColumn("w", F.lit(-1)))
           .groupBy("img").agg(F.sum("w").alias("w")))
    return net.where(F.col("w") > 0).select("img.*")


# --- publish ---------------------------------------------------------------------------------

def change_messages(events: DataFrame, table: str, image_cols: list[str],
                    typed: dict[str, Column] | None = None, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Flat JSON change messages with ``before.<c>``, ``after.<c>``, ``source.<field>`` and ``op``.

    ``typed`` maps a column to an expression over ``img`` giving the value to publish
    (for example a number parsed from text); other columns publish as they are. The
    source position ``source.lsn`` follows the snapshots, deletes first within one, and
    ``position`` repeats it for the publisher.
    """
    typed = typed or {}

    def image(side: str) -> Column:
        return F.struct(*[(typed[c](F.col(f"{side}.{c}")) if c in typed else F.col(side)[c]).alias(c)
                          for c in image_cols]).alias(side)

    position = (F.col("snapshot_no") * 2 + F.when(F.col("op") == "d", 0).otherwise(1)).cast("bigint")
    source = F.struct(F.lit(table).alias("table"), F.when(F.col("op") == "r", "true").otherwise("false").alias("snapshot"),
                      position.alias("lsn"))
    fields = flatten(events.select(F.col("user_id").alias("key"), image("before"), image("after"), source.alias("source"), "op"))
    routed = route_changes(fields, [table], "`source.table`", prefix)
    message = [F.col(f"`{c}`") for c in fields.columns if c != "key"]
    return routed.select("topic", "key", encode_json(*message).alias("value"), F.col("`source.lsn`").alias("position"))


def route_changes(df: DataFrame, tables: list[str], table_col: str = "source_table",
                  prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Keep changes of the listed tables and name each row's topic ``<prefix>.<table>``."""
    return (df.where(F.col(table_col).isin(tables))
            .withColumn("topic", F.concat_ws(".", F.lit(prefix), F.col(table_col))))


def flatten(df: DataFrame, delimiter: str = ".") -> DataFrame:
    """Flatten nested struct columns into top-level fields named by their path."""
    def walk(dtype: T.DataType, path: list[str], expr: Column) -> list[Column]:
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                out += walk(f.dataType, path + [f.name], expr.getField(f.name))
            return out
        return [expr.alias(delimiter.join(path))]

    cols = []
    for f in df.schema.fields:
        cols += walk(f.dataType, [f.name], F.col(f"`{f.name}`"))
    return df.select(*cols)


# --- decode ----------------------------------------------------------------------------------

def parse(value: Column) -> Column:
    """The message value as a VARIANT, or NULL when it is not one valid JSON value.

    The parser ignores text after a value. Inside an array such text is an error or a
    further element, so only a value followed by the closing 0 counts.
    """
    def first(x: Column) -> Column:
        alone = F.try_variant_get(x, "$[1]", "int").eqNullSafe(0) & F.variant_get(x, "$[2]", "variant").isNull()
        return F.when(alone, F.variant_get(x, "$[0]", "variant"))

    return F.element_at(F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]")))), first), 1)


def _path(key: str) -> str:
    return f'$["{key}"]'


def field(v: Column, key: str, type_name: str) -> Column:
    """Field ``key`` (dots are part of the name) of a parsed message, cast to ``type_name``."""
    return F.try_variant_get(v, _path(key), type_name)


def field_type(v: Column, key: str) -> Column:
    """JSON type of field ``key``: STRING, BIGINT, VOID for JSON null, ..., NULL when absent."""
    return F.schema_of_variant(F.variant_get(v, _path(key), "variant"))


def _type_ok(v: Column, key: str, allowed: list[str]) -> Column:
    t = field_type(v, key)
    return t.isNull() | t.isin(*allowed, "VOID")


def image_types_ok(v: Column, schema: T.StructType, side: str = "after") -> Column:
    """True when every ``<side>.<column>`` field of the message has its column's JSON type."""
    ok = F.lit(True)
    for f in schema.fields:
        allowed = INTEGER_TYPES if isinstance(f.dataType, T.LongType) else ["STRING"]
        ok = ok & _type_ok(v, f"{side}.{f.name}", allowed)
    return ok


def is_object(v: Column) -> Column:
    """True when a parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def let(value: Column, body) -> Column:
    """Evaluate ``body`` with ``value`` bound once to a lambda variable.

    Checks that read many fields of one parsed message stay a single parse even
    when the optimizer pushes a filter through the projection that parsed it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def malformed(value: Column, v: Column, schema: T.StructType) -> Column:
    """A non-NULL value that is not a JSON object or has a wrongly typed after-image field."""
    return value.isNotNull() & ~let(v, lambda x: is_object(x) & image_types_ok(x, schema))


def after_image(v: Column, schema: T.StructType, defaults: bool = True) -> list[Column]:
    """The after-image columns of a parsed message, whatever its op.

    With ``defaults`` a missing or NULL value becomes '' for text and 0 for numbers,
    as the append-only replica stores it; otherwise NULL stays NULL.
    """
    cols = []
    for f in schema.fields:
        is_long = isinstance(f.dataType, T.LongType)
        value = field(v, f"after.{f.name}", "bigint" if is_long else "string")
        if defaults:
            value = F.coalesce(value, F.lit(0 if is_long else "").cast(f.dataType))
        cols.append(value.alias(f.name))
    return cols


def dedupe_messages(feed: DataFrame) -> DataFrame:
    """One row per message of a stored feed; replayed reads add nothing.

    Rows that share a message key are copies, so a distinct over whole rows keeps one of
    each and runs as a hash aggregation. It can run after decoding, on the few decoded
    columns (with the message key kept). Streams use ``unseen_messages`` instead.
    """
    return feed.distinct()


def op_of(x: Column) -> Column:
    """The message's operation as text."""
    return field(x, "op", "string")


def lsn_of(x: Column) -> Column:
    """The source log position, when it is an integer."""
    return F.when(field_type(x, "source.lsn").isin(*INTEGER_TYPES), field(x, "source.lsn", "bigint"))


# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the range a timestamp can hold.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def source_millis_of(x: Column) -> Column:
    """The source commit time in epoch milliseconds, when it is a number that fits BIGINT.

    Read with a non-failing cast, so an odd value gives NULL instead of stopping the job
    under ANSI arithmetic.
    """
    kind = field_type(x, "source.ts_ms")
    return F.when(kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL"),
                  F.coalesce(field(x, "source.ts_ms", "bigint"),
                             F.floor(field(x, "source.ts_ms", "double")).try_cast("bigint")))


def commit_millis_of(x: Column) -> Column:
    """The source commit time in epoch milliseconds, when a timestamp can hold it."""
    millis = source_millis_of(x)
    return F.when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)


def key_of(x: Column, key: str = "user_id") -> Column:
    """A change's key: the before-image key of a delete, else the after-image key."""
    return F.when(op_of(x) == "d", field(x, f"before.{key}", "string")).otherwise(field(x, f"after.{key}", "string"))


def decoded_feed(feed: DataFrame) -> DataFrame:
    """Messages with their parsed value ``v``, op, commit position and commit time.

    The value is parsed once per row; the other fields are read from the parsed
    value bound to a lambda variable.
    """
    def fields(x: Column) -> Column:
        return F.struct(x.alias("v"), op_of(x).alias("op"), lsn_of(x).alias("lsn"), commit_millis_of(x).alias("ts_ms"))

    decoded = let(parse(F.col("msg_value")), fields)
    return feed.select(*KEY, "msg_value", "msg_timestamp", decoded.alias("d")).select(
        *KEY, "msg_value", "msg_timestamp", "d.v", "d.op", "d.lsn", "d.ts_ms")


def decode_rows(df: DataFrame, passthrough: list[str], fields, keep) -> DataFrame:
    """Parse each ``msg_value`` once and emit ``fields(v)`` for the rows where ``keep(v)`` holds.

    ``fields`` maps a parsed value to named columns and ``keep`` to a condition. Both
    are evaluated inside one lambda and emitted through a generator (a filtered
    one-element array), so neither filter pushdown nor projection collapsing can
    repeat the JSON parse per condition.
    """
    def emit(x: Column) -> Column:
        row = F.struct(*[c.alias(n) for n, c in fields(x).items()], keep(x).alias("_keep"))
        return F.filter(F.array(row), lambda r: r["_keep"])

    return df.select(*passthrough, F.inline(let(parse(F.col("msg_value")), emit))).drop("_keep")


def keyed_changes(messages: DataFrame, schema: T.StructType, key: str = "user_id",
                  passthrough: tuple[str, ...] = ("kafka_offset",)) -> DataFrame:
    """Decodable messages of one table as keyed upserts and deletes, parsed once per message.

    r/c/u carry their after-image (NULL stays NULL), d deletes its before-image key;
    tombstones, malformed values and messages without a key are left out.
    """
    image = [f for f in schema.fields if f.name != key]

    def fields(x: Column) -> dict[str, Column]:
        is_delete = op_of(x) == "d"
        out = {key: key_of(x, key)}
        for f in image:
            out[f.name] = field(x, f"after.{f.name}", "bigint" if isinstance(f.dataType, T.LongType) else "string")
        out["deleted"] = F.coalesce(is_delete, F.lit(False))
        out["lsn"] = lsn_of(x)
        return out

    def keep(x: Column) -> Column:
        return ~malformed(F.col("msg_value"), x, schema) & F.col("msg_value").isNotNull() & key_of(x, key).isNotNull()

    return decode_rows(messages, list(passthrough), fields, keep)


def latest_state(changes: DataFrame, key_cols: list[str], image_cols: list[str]) -> DataFrame:
    """The last change per key by (lsn, kafka_offset), as one row with a ``deleted`` flag.

    ``max_by`` combines map-side, so a key with many changes costs one partial row
    per partition.
    """
    order = F.struct(F.col("lsn"), F.col("kafka_offset"))
    payload = F.struct(*[F.col(c) for c in image_cols + ["deleted", "lsn", "kafka_offset"]])
    return (changes.groupBy(*key_cols).agg(F.max_by(payload, order).alias("s"))
            .select(*key_cols, *[F.col("s")[c].alias(c) for c in image_cols + ["deleted", "lsn", "kafka_offset"]]))
