"""Topic sinks write pairs that read back exactly."""

from pyspark.sql import functions as F

from fleetscope.plans import images
from fleetscope.sources import keyed_text, write_counts, write_topic
from fleetscope.sources.topics import read_topic


def test_counts_round_trip(spark, scratch, data_dir):
    counts = images.count_by_image(spark, f"{data_dir}/sf0.001")
    write_counts(counts, f"{scratch}/counts")
    back = {r.key: int.from_bytes(bytes(r.value), "big", signed=True) for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert back == {r.image: r["count"] for r in counts.collect()}


def test_keyed_pairs_round_trip(spark, scratch, data_dir):
    recs = read_topic(spark, f"{data_dir}/sf0.001/image_events.parquet")
    pairs = keyed_text(recs, "key", "value")
    write_topic(pairs, f"{scratch}/pairs")
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/pairs").collect()), key=str)
    assert got == sorted(map(tuple, pairs.collect()), key=str)


def test_kafka_rows_become_envelope_rows(spark):
    from fleetscope.schemas import ENVELOPE
    from fleetscope.sources import kafka_to_envelope

    # Made-up rows in the shape Spark's Kafka source produces (binary key and value).
    raw = spark.createDataFrame(
        [(b"h1", b"[]", "t", 0, 5, "2026-03-02 00:00:00", 0), (None, None, "t", 1, 6, "2026-03-02 00:00:01", 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp string, timestampType int",
    ).withColumn("timestamp", F.to_timestamp("timestamp"))
    env = kafka_to_envelope(raw)
    assert env.schema == ENVELOPE
    assert [tuple(r)[4:] for r in env.orderBy("offset").collect()] == [("h1", "[]"), (None, None)]
