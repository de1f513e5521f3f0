"""Topics: address resolution, Kafka connector options and row conversion, and file streaming."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit

from gaugeline.operators.decoding import to_passthrough_messages
from gaugeline.sources.topics import (
    KAFKA_OPTION_PREFIX,
    ConsoleSink,
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    open_sink,
    open_topic,
    to_kafka_rows,
)
from gaugeline.streaming.runner import for_each_batch, supervise
from tests.small_tables import at, records, to_sorted_tuples


@pytest.mark.parametrize(
    ("address", "kind"),
    [
        ("a:9092", KafkaTopic),
        ("a:9092, b.example:9093", KafkaTopic),
        ("/topics:1", FolderTopic),
    ],
)
def test_address_resolves_to_kafka_or_folder_topic(session, address, kind):
    assert isinstance(open_topic(session, address, "readings"), kind)
    assert isinstance(open_sink(session, address, "console"), ConsoleSink)


def test_session_config_is_forwarded_to_kafka_options(session):
    session.conf.set(f"{KAFKA_OPTION_PREFIX}kafka.security.protocol", "SSL")
    session.conf.set(f"{KAFKA_OPTION_PREFIX}maxOffsetsPerTrigger", "500")
    assert KafkaTopic(session, "a:9092", "readings").read_options("latest") == {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
        "maxOffsetsPerTrigger": "500",
        "subscribe": "readings",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }


def test_kafka_row_round_trip_preserves_payload_and_origin(session):
    sent_df = to_kafka_rows(
        to_passthrough_messages(
            records(session, [(b"\xff", at(seconds=0.000001))], first_id=7)
        )
    )
    with_metadata_df = sent_df.withColumns({"offset": lit(5), "timestamp": lit(at(9))})
    received_df = from_kafka_rows(
        with_metadata_df.withColumn("partition", explode(lit([0, 1])))
    )
    assert to_sorted_tuples(
        received_df, "record_id", "partition_no", "payload", "received_at"
    ) == [
        (5, 0, b"\xff", at(9)),
        (2**48 + 5, 1, b"\xff", at(9)),
    ]
    assert set(to_sorted_tuples(received_df.select("origin.*"))) == {
        (7, 0, at(seconds=0.000001))
    }


def collect_batches(topic, run):
    batches = []

    def collect_record_ids(batch):
        batches.append(
            [record_id for (record_id,) in to_sorted_tuples(batch.rows, "record_id")]
        )

    supervise(
        [for_each_batch(topic.subscribe(run), collect_record_ids, run, "noted")], run
    )
    return batches


def test_folder_topic_streams_bounded_batches_in_arrival_order(session, run, tmp_path):
    topic = FolderTopic(session, str(tmp_path / "topic"), batch_rows=25)
    topic.deliver(records(session, [(b"", at(-minutes)) for minutes in range(100)]))
    batches = collect_batches(topic, run)
    assert [record_id for batch in reversed(batches) for record_id in batch] == list(
        range(100)
    )
    assert max(map(len, batches)) <= 30


def test_starting_offsets_apply_only_to_first_run(session, run, tmp_path):
    topic = FolderTopic(session, str(tmp_path / "topic"))
    topic.deliver(records(session, [(b"", at(0))], first_id=0), at(1))
    assert collect_batches(topic, replace(run, start="latest")) == []
    topic.deliver(records(session, [(b"", at(1))], first_id=1), at(2))
    assert collect_batches(topic, replace(run, start="earliest")) == [[1]]
