"""A recovery drill that runs the real consumer to show that restarts and checkpoint resets are safe."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from playmeter.session import run_in_parallel
from playmeter.sources.inline import create_local_df
from playmeter.sources.journal import CONSUMER, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.messages import TOPICS, Topic, is_in_topics
from playmeter.streaming.consumer import Consumer
from playmeter.streaming.runner import reset_checkpoint

_REPORT_SCHEMA = (
    "pass_number int, topic string, received bigint, inserted bigint, rows_after bigint"
)


def recovery_drill(
    lake: Lake, messages: DataFrame, rewound: Topic, as_of: datetime
) -> DataFrame:
    """Consume both topics, restart, then rerun with one topic's checkpoint reset. Return the counts for each pass.

    The second pass must receive nothing, because a checkpoint takes precedence over the starting offsets.
    The third must receive every message in the ``rewound`` topic and insert none of them.
    """
    report_rows = _consume_topics(lake, messages, as_of, pass_number=1)
    report_rows += _consume_topics(lake, messages, as_of, pass_number=2)
    reset_checkpoint(lake, rewound.name)
    report_rows += _consume_topics(lake, messages, as_of, pass_number=3)
    return create_local_df(lake.spark, report_rows, _REPORT_SCHEMA)


def _consume_topics(
    lake: Lake, messages: DataFrame, as_of: datetime, pass_number: int
) -> list[tuple]:
    """Run one journaled consumer pass with a separate checkpoint per topic, and return its report rows."""

    def consume_topic(topic: Topic) -> tuple:
        consumer.drain(messages.filter(is_in_topics(topic)), position=topic.name)
        row_count = lake.table(topic.events).read().count()
        return (
            pass_number,
            topic.name,
            consumer.received[topic.name],
            consumer.inserted[topic.name],
            row_count,
        )

    with journaled(lake, CONSUMER) as run:
        consumer = Consumer(lake, run, as_of, mapped_only=False)
        return run_in_parallel(
            lake.spark, *(partial(consume_topic, topic) for topic in TOPICS)
        )
