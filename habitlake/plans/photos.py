"""Jobs over the chat bot's updates and the downloaded photo bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitlake.functions.columns import utc_date, utc_seconds, valid_time
from habitlake.operators.objects import (downloaded, largest_photos, latest_content, latest_digest, latest_length,
                                         latest_objects, photo_objects, unique_updates, update_summary)
from habitlake.plans.common import table
from habitlake.schemas import OBJECTS
from habitlake.session import run_dir
from habitlake.sources.tables import read_table_stream
from habitlake.streaming.sinks import committed_versions, write_batch


def _updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unique_updates(update_summary(table(spark, sf_dir, "photo_messages")))


# --- object store --------------------------------------------------------------------------

def start_store_photos(messages: DataFrame, files: DataFrame, objects_path: str, checkpoint: str,
                       bucket: str = "test", trigger: dict | None = None) -> StreamingQuery:
    """Store the largest size of every photo sent to the bot as an object.

    Bot updates arrive as a stream; each micro-batch looks up the latest bytes of
    its photos and appends the objects with the batch id as write sequence, into
    a folder per batch so a replayed batch replaces its own attempt. Repeated
    updates within a batch are dropped there; one polled again in a later batch
    rewrites the same object under the same key, which readers see once, so the
    stream keeps no deduplication state and never drops an update as late.
    """
    photos = largest_photos(update_summary(messages))

    def sink(batch: DataFrame, batch_id: int) -> None:
        objects = (photo_objects(batch.distinct(), files, bucket)
                   .withColumn("write_seq", F.lit(batch_id).cast("bigint")))
        write_batch(objects, objects_path, batch_id)

    writer = photos.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_objects(spark: SparkSession, objects_path: str) -> DataFrame:
    """The stored objects, latest write per key."""
    if not committed_versions(spark, objects_path, "batch_id="):
        return spark.createDataFrame([], OBJECTS)
    return latest_objects(spark.read.parquet(objects_path))


def store_photos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the photo object stream over the bot's updates once and read the stored objects."""
    folder = run_dir(spark, "objects")
    query = start_store_photos(read_table_stream(spark, sf_dir, "photo_messages"),
                               table(spark, sf_dir, "photo_files"), f"{folder}/objects", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_objects(spark, f"{folder}/objects")


STORED_OBJECTS_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM photo_messages),
p AS (SELECT photo[len(photo)].file_id AS file_id, photo[len(photo)].file_size AS size FROM u WHERE len(photo) > 0),
f AS (SELECT file_id, arg_max(content, fetched_at) AS content FROM photo_files WHERE content IS NOT NULL GROUP BY file_id)
SELECT DISTINCT 'test' AS bucket, p.file_id || '.jpg' AS object_key, size, content FROM p JOIN f ON p.file_id = f.file_id
"""


# --- reports over photos -----------------------------------------------------------------------

def photo_storage_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Photo messages and stored bytes of their largest sizes per sender and month."""
    photos = largest_photos(_updates(spark, sf_dir)).select(
        "from_id", F.trunc(utc_date("sent_at"), "month").alias("month"), "file_id")
    per_file = photos.groupBy("from_id", "month", "file_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = latest_length(table(spark, sf_dir, "photo_files"))
    return (per_file.join(sizes, "file_id", "left").groupBy("from_id", "month")
            .agg(F.sum("n").alias("photo_messages"),
                 F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("stored_bytes")))


PHOTO_BYTES_PER_SENDER_MONTH_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM photo_messages),
p AS (SELECT from_id, CAST(date_trunc('month', timezone('UTC', sent_at)) AS DATE) AS month,
             photo[len(photo)].file_id AS file_id
      FROM u WHERE len(photo) > 0),
f AS (SELECT file_id, octet_length(arg_max(content, fetched_at)) AS bytes FROM photo_files
      WHERE content IS NOT NULL GROUP BY file_id),
pf AS (SELECT from_id, month, file_id, count(*) AS n FROM p GROUP BY ALL)
SELECT from_id, month, CAST(sum(n) AS BIGINT) AS photo_messages, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS stored_bytes
FROM pf LEFT JOIN f USING (file_id) GROUP BY from_id, month
"""


def duplicate_photo_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """File ids whose latest stored bytes are byte-for-byte identical.

    Candidates are found by SHA-256 and length, computed before any shuffle so photo
    bytes stay put; only the candidates' bytes are then grouped to confirm exact
    equality, so a hash collision can never merge different photos.
    """
    files = table(spark, sf_dir, "photo_files")
    digests = latest_digest(files)
    shared = (digests.groupBy("sha256", "bytes").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= 2).drop("n"))
    candidates = digests.join(shared, ["sha256", "bytes"], "left_semi").select("file_id")
    contents = latest_content(downloaded(files).join(candidates, "file_id", "left_semi"))
    groups = contents.groupBy("content").agg(
        F.sort_array(F.collect_list("file_id")).alias("file_ids"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        "file_ids", "copies", F.length("content").cast("bigint").alias("bytes"))


IDENTICAL_PHOTO_BYTES_SQL = """
WITH f AS (SELECT file_id, arg_max(content, fetched_at) AS content FROM photo_files
           WHERE content IS NOT NULL GROUP BY file_id)
SELECT list_sort(list(file_id)) AS file_ids, count(*) AS copies, CAST(octet_length(content) AS BIGINT) AS bytes
FROM f GROUP BY content HAVING count(*) >= 2
"""


def missing_photo_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Photo messages whose largest size has no download with bytes."""
    photos = largest_photos(_updates(spark, sf_dir))
    fetched = downloaded(table(spark, sf_dir, "photo_files")).select("file_id")
    return photos.join(fetched, "file_id", "left_anti").select("update_id", "from_id", "sent_at", "file_id")


UNFETCHED_PHOTOS_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM photo_messages),
p AS (SELECT update_id, from_id, sent_at, photo[len(photo)].file_id AS file_id FROM u WHERE len(photo) > 0)
SELECT * FROM p WHERE file_id NOT IN (SELECT file_id FROM photo_files WHERE content IS NOT NULL)
"""


def bot_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Updates, photo updates and distinct senders per UTC day."""
    updates = _updates(spark, sf_dir)
    return updates.groupBy(utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("has_photo"), 1)).alias("photo_updates"),
        F.countDistinct("from_id").alias("senders"))


DAILY_BOT_TRAFFIC_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM photo_messages)
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS updates,
       count(*) FILTER (WHERE coalesce(len(photo), 0) > 0) AS photo_updates, count(DISTINCT from_id) AS senders
FROM u GROUP BY 1
"""


# --- photos of a report ----------------------------------------------------------------------------

def first_report_from(reports: DataFrame, photos: DataFrame) -> DataFrame:
    """Add ``report`` to photos: the second of the sender's first report that is not before ``second``; photos without one go.

    Both sides have ``user_id`` and ``second``. Only hours are brought together per user. Within
    an hour a photo looks its report up in a list of at most 3,600 seconds, so neither the
    reports nor the photos of a busy user meet in one task.
    """
    hour = F.floor(F.col("second") / 3600).alias("hour")
    hours = (reports.groupBy("user_id", hour).agg(F.array_sort(F.collect_set("second")).alias("seconds"))
             .unionByName(photos.select("user_id", hour).distinct(), allowMissingColumns=True)
             .groupBy("user_id", "hour").agg(F.max("seconds").alias("seconds")))
    after = Window.partitionBy("user_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    later = F.first(F.get("seconds", F.lit(0)), ignorenulls=True).over(after)
    known = hours.select(F.col("user_id").alias("reporter"), F.col("hour").alias("at"), "seconds", later.alias("later"))
    same_hour = F.get(F.filter("seconds", lambda second: second >= F.col("second")), F.lit(0))
    return (photos.withColumn("hour", F.floor(F.col("second") / 3600)).join(known, (F.col("user_id") == F.col("reporter")) & (F.col("hour") == F.col("at")))
            .select(*photos.columns, F.coalesce(same_hour, "later").alias("report")).where("report IS NOT NULL"))


def match_report_photos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every photo report with the photos its sender sent for it: those since the report before, oldest first."""
    reports = (table(spark, sf_dir, "reports_data").where("pari_report = 'photo'").select("user_id", valid_time("date").alias("date"))
               .where("date IS NOT NULL").distinct().withColumn("second", utc_seconds("date")))
    photos = (largest_photos(unique_updates(update_summary(table(spark, sf_dir, "photo_messages")))).where("file_id IS NOT NULL")
              .select(F.col("from_id").cast("string").alias("user_id"), F.floor(F.unix_micros("sent_at") / 1_000_000).alias("second"),
                      "sent_at", "update_id", "file_id"))
    sent = (first_report_from(reports, photos).groupBy(F.col("user_id").alias("sender"), "report")
            .agg(F.array_sort(F.collect_list(F.struct("sent_at", "update_id", "file_id"))).alias("photos")))
    return (reports.join(sent, (F.col("user_id") == F.col("sender")) & (F.col("second") == F.col("report")), "left")
            .select("user_id", "date", F.coalesce(F.col("photos.file_id"), F.array().cast("array<string>")).alias("file_ids"),
                    F.array_max("photos.sent_at").alias("last_sent_at")))


REPORT_PHOTOS_SQL = """
WITH r AS (SELECT DISTINCT user_id, date, TRY_CAST(date AS TIMESTAMP) AS t FROM reports_data
           WHERE pari_report = 'photo' AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
p AS (SELECT DISTINCT update_id, CAST(from_id AS VARCHAR) AS user_id, sent_at, photo[-1].file_id AS file_id,
             date_trunc('second', CAST(sent_at AS TIMESTAMP)) AS t FROM photo_messages WHERE len(photo) > 0 AND photo[-1].file_id IS NOT NULL),
m AS (SELECT r.user_id, r.date, p.update_id, p.file_id, p.sent_at
      FROM p ASOF JOIN (SELECT * FROM r WHERE t IS NOT NULL) r ON p.user_id = r.user_id AND p.t <= r.t)
SELECT r.user_id, r.date, coalesce(list(m.file_id ORDER BY m.sent_at, m.update_id) FILTER (WHERE m.file_id IS NOT NULL), []) AS file_ids,
       max(m.sent_at) AS last_sent_at
FROM r LEFT JOIN m ON m.user_id = r.user_id AND m.date = r.date WHERE r.t IS NOT NULL GROUP BY 1, 2
"""
