"""Classification of raw socket frames as bar messages, control frames or unreadable frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.messages import decode, raw_symbol
from barflow.schemas import BAR_KEY


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame once into ``record`` or ``unreadable``; both are null for control frames.

    A JSON object with a top-level bar key, even with a null value, becomes a record of a
    single-partition topic, so any job that reads the topic can also read a bronze directory.
    ``record_key`` is the symbol and ``event_ms`` is the event time; each is null unless it has the
    expected JSON type. A frame is unreadable if it is null, blank, malformed or not a JSON object.
    """
    json_keys = F.json_object_keys("frame_text")
    has_bar_key = F.isnotnull("sent.bar") | (
        F.isnotnull("sent") & F.array_contains(json_keys, BAR_KEY)
    )
    record = F.struct(
        F.col("frame_id").alias("log_offset"),
        F.lit(0).cast("long").alias("topic_partition"),
        F.col("received_at").alias("logged_at"),
        raw_symbol().alias("record_key"),
        "payload",
        F.col("sent.event_time").alias("event_ms"),
    )
    payload_df = frames.withColumn("payload", F.col("frame_text").cast("binary"))
    return decode(payload_df, bar_fields=()).select(
        F.when(has_bar_key, record).alias("record"),
        F.when(F.isnull("sent"), F.struct(*frames.columns)).alias("unreadable"),
    )


def select_bar_records(frames: DataFrame) -> DataFrame:
    """Select the topic records from the output of ``classify_frames``."""
    return frames.filter(F.isnotnull("record")).select("record.*")


def unreadable_frames(frames: DataFrame) -> DataFrame:
    """Select the unreadable frames, as received, from the output of ``classify_frames``."""
    return frames.filter(F.isnotnull("unreadable")).select("unreadable.*")
