"""Photo objects: largest photo sizes, latest downloaded bytes, and an append-only object store.

Objects are appended with a write sequence and the latest write per
(bucket, key) wins on read, so storing a key again replaces it without
rewriting earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.functions.columns import has_photo, last_element, object_key


def update_summary(messages: DataFrame) -> DataFrame:
    """The fields of a bot update the photo jobs use: sender, time, whether it carries a
    photo, and the file id and size of the photo's largest (last) size."""
    largest = last_element("photo")
    return messages.select(
        "update_id", "from_id", "sent_at", has_photo("photo").alias("has_photo"),
        largest["file_id"].alias("file_id"), largest["file_size"].alias("file_size"))


def unique_updates(updates: DataFrame) -> DataFrame:
    """One row per bot update; an update polled twice repeats its whole row.

    Apply it after ``update_summary`` so the deduplicating shuffle carries only the
    used fields.
    """
    return updates.distinct()


def largest_photos(updates: DataFrame) -> DataFrame:
    """Updates that carry a photo, with the file id and size of its largest size."""
    return updates.where("has_photo").select("update_id", "from_id", "sent_at", "file_id", "file_size")


def downloaded(files: DataFrame) -> DataFrame:
    """Download rows that carry bytes."""
    return files.where(F.col("content").isNotNull())


def latest_content(files: DataFrame) -> DataFrame:
    """Per file id, the bytes of its latest download with content."""
    return downloaded(files).groupBy("file_id").agg(F.max_by("content", "fetched_at").alias("content"))


def latest_digest(files: DataFrame) -> DataFrame:
    """Per file id, the SHA-256 and length of its latest download with content.

    The digest is taken before the shuffle, so photo bytes never cross the network.
    """
    digest = F.struct(F.sha2("content", 256).alias("sha256"), F.length("content").alias("bytes"))
    return (downloaded(files).groupBy("file_id").agg(F.max_by(digest, "fetched_at").alias("d"))
            .select("file_id", "d.sha256", "d.bytes"))


def latest_length(files: DataFrame) -> DataFrame:
    """Per file id, the byte length of its latest download with content (no hashing)."""
    return (downloaded(files).groupBy("file_id")
            .agg(F.max_by(F.length("content"), "fetched_at").alias("bytes")))


def photo_objects(photos: DataFrame, files: DataFrame, bucket: str = "test", suffix: str = ".jpg") -> DataFrame:
    """Objects for photo messages: key ``<file_id><suffix>``, the photo's size and its latest bytes.

    Downloads are first narrowed to the file ids present, a semi join that
    adaptive execution broadcasts when the photo side turns out small.
    """
    wanted = downloaded(files).join(photos.select("file_id").distinct(), "file_id", "left_semi")
    contents = latest_content(wanted)
    return photos.join(contents, "file_id").select(
        F.lit(bucket).alias("bucket"), object_key("file_id", suffix).alias("object_key"),
        F.col("file_size").alias("size"), "content", "update_id")


def latest_objects(objects: DataFrame) -> DataFrame:
    """The object store as readers see it: the latest write per (bucket, object_key)."""
    payload = F.struct("size", "content")
    order = F.struct("write_seq", "update_id")
    return (objects.groupBy("bucket", "object_key").agg(F.max_by(payload, order).alias("o"))
            .select("bucket", "object_key", "o.size", "o.content"))
