"""Audits of broker deliveries: invalid messages, duplicates and consumer lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.instants import HOUR, add_duration, utc_day
from playmeter.operators.keys import union_by_name
from playmeter.operators.lookup import broadcast_if_small
from playmeter.outcome import Outcome
from playmeter.session import run_in_parallel
from playmeter.sources.files import materialize
from playmeter.sources.lake import Lake
from playmeter.sources.messages import (
    PLAYER_TOPIC,
    TOPICS,
    VIEWER_TOPIC,
    decode,
    is_in_topics,
)
from playmeter.sources.tables import (
    GAME_MAPPING,
    READING_KEY,
    TOPIC_MESSAGES,
    TableSpec,
)

BROKER_RETENTION = 168 * HOUR

BAD_MESSAGES = TableSpec(
    "bad_messages",
    "topic string, kafka_partition int, kafka_offset bigint, reason string, deliveries bigint, message_value string",
)
GOOD_MESSAGES = TableSpec(
    "good_messages",
    f"{TOPIC_MESSAGES.columns}, deliveries bigint",
    TOPIC_MESSAGES.key,
    "published_at",
    bulky=True,
)


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``deliveries`` count. Redeliveries are exact duplicates."""
    return deliveries.groupBy(*deliveries.columns).agg(F.count("*").alias("deliveries"))


def sort_out_messages(lake: Lake) -> Outcome:
    """Route each distinct message to ``good_messages``, or to ``bad_messages`` with its reject reason.

    One invalid message would otherwise fail its whole batch. Returns the invalid messages.
    """
    messages = deduplicate_messages(lake.read(TOPIC_MESSAGES))
    validated = materialize(
        decode(messages, lake.read(GAME_MAPPING)).select(*messages.columns, "reason")
    )
    invalid_write, valid_write = run_in_parallel(
        lake.spark,
        lambda: lake.table(BAD_MESSAGES).replace(
            validated.filter("reason IS NOT NULL").select(*BAD_MESSAGES.schema.names)
        ),
        lambda: lake.table(GOOD_MESSAGES).replace(
            validated.filter("reason IS NULL").drop("reason")
        ),
    )
    return Outcome(
        invalid_write.read(),
        {"good": valid_write.metrics["rows"], "bad": invalid_write.metrics["rows"]},
    )


def compute_consumer_lag(
    messages: DataFrame, players: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Count the messages past each partition's last stored offset and compute when the oldest expires."""
    partition_cols = ["topic", "kafka_partition"]
    stored_offsets = (
        _union_with_topic(players, viewers)
        .groupBy(*partition_cols)
        .agg(F.max("kafka_offset").alias("stored_offset"))
    )
    published_offsets = (
        messages.filter(is_in_topics(*TOPICS))
        .select(*partition_cols, "kafka_offset", "published_at")
        .distinct()
    )
    is_pending = F.isnull("stored_offset") | (
        F.col("kafka_offset") > F.col("stored_offset")
    )
    return (
        published_offsets.join(
            broadcast_if_small(stored_offsets), partition_cols, "left"
        )
        .groupBy(*partition_cols, "stored_offset")
        .agg(
            F.max("kafka_offset").alias("end_offset"),
            F.count_if(is_pending).alias("pending"),
            F.min(F.when(is_pending, F.col("published_at"))).alias("oldest_pending_at"),
        )
        .withColumn("expires_at", add_duration("oldest_pending_at", BROKER_RETENTION))
    )


def reconcile_deliveries(
    messages: DataFrame, mapping: DataFrame, players: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Count redelivered, rejected, already stored, resent and new deliveries per topic and day.

    Only the earliest valid message for a reading counts as new, and only its day is needed.
    Messages are therefore aggregated by reading and day instead of being sorted.
    """

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("messages")).otherwise(0))

    key_cols = ["topic", *READING_KEY]
    decoded = decode(messages.filter(is_in_topics(*TOPICS)), mapping)
    derived_cols = F.isnull("reason").alias("good"), utc_day("published_at").alias(
        "day"
    )
    # Deduplicate after decoding to avoid shuffling the raw payloads.
    validated = materialize(
        deduplicate_messages(
            decoded.select(*TOPIC_MESSAGES.key, *READING_KEY, *derived_cols)
        )
    )
    min_collected_at = validated.filter("good").agg(F.min("collected_at")).scalar()
    stored_keys = (
        _union_with_topic(players, viewers)
        .filter(F.col("collected_at") >= min_collected_at)
        .select(*key_cols)
        .distinct()
    )
    is_valid = F.col("good")
    is_new = is_valid & F.isnull("stored")
    inserted_count = F.count_if(is_new & (F.col("day") == F.col("first_day")))
    return (
        validated.groupBy(*key_cols, "good", "day")
        .agg(F.sum("deliveries").alias("deliveries"), F.count("*").alias("messages"))
        .join(stored_keys.withColumn("stored", F.lit(True)), key_cols, "left")
        .withColumn(
            "first_day", F.min("day").over(Window.partitionBy(*key_cols, "good"))
        )
        .groupBy("topic", "day")
        .agg(
            F.sum("deliveries").alias("received"),
            (F.sum("deliveries") - F.sum("messages")).alias("redelivered"),
            count_messages_if(~is_valid).alias("rejected"),
            count_messages_if(is_valid & F.col("stored")).alias("already_stored"),
            (count_messages_if(is_new) - inserted_count).alias("resent"),
            inserted_count.alias("inserted"),
        )
    )


def _union_with_topic(players: DataFrame, viewers: DataFrame) -> DataFrame:
    events_by_topic = {PLAYER_TOPIC.name: players, VIEWER_TOPIC.name: viewers}
    return union_by_name(
        df.withColumn("topic", F.lit(topic)) for topic, df in events_by_topic.items()
    )
