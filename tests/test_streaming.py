"""Test streaming jobs against batch results, with out-of-order input, restarts and replays."""

import datetime as dt
import json
import random
import re
import uuid
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterlake.operators import facts
from meterlake.operators.cleansing import complete_trips
from meterlake.operators.feed import parse_messages
from meterlake.plans.gold import build_gold
from meterlake.queries import streams as queries
from meterlake.schemas import (
    BIGINT,
    CORE_COLUMNS,
    CORE_SOURCE_NAMES,
    DLQ_MESSAGES_SCHEMA,
    DOUBLE,
    ROUTE_COLUMNS,
    RUN_LOG_SCHEMA,
    TRIP_FEED_SCHEMA,
    TRIPS_SCHEMA,
    ZONE_FACT,
)
from meterlake.sources import layers
from meterlake.sources.gold_exports import read_export
from meterlake.sources.tables import read_table
from meterlake.streaming import base, feed, monitoring, trips
from tests import awkward_tables
from tests.support import (
    FEBRUARY,
    JANUARY,
    make_arrow_table,
    assert_rows_equal,
    at,
    make_df,
    generate_mutations,
    to_source_table,
    put,
    read_records,
    rows,
    trip,
)


def payload(**overrides):
    fields = {name: trip()[name.lower()] for name in CORE_SOURCE_NAMES}
    return json.dumps(
        fields | {"tpep_pickup_datetime": "2024-03-10 02:30:00"} | overrides
    )


# Synthetic edge-case and malformed payloads.
PAYLOADS = [
    payload(),
    payload(),
    f"\n {payload(fare_amount=12, note={'VendorID': 'x'}, PULocationID=300)} ",
    payload(tpep_pickup_datetime="2024-03-10 00:14:59", total_amount=-1e-3),
    payload(tpep_pickup_datetime="2031-01-01 00:00:00", DOLocationID=-(2**63)),
    payload(tpep_pickup_datetime="1969-12-31 23:50:00", tip_amount=10**40),
    payload(trip_distance=0.1 + 0.2, fare_amount=1.2345678901234567e19),
    payload(VendorID=2**63),
    payload(VendorID=1.0),
    payload(VendorID=True),
    payload(VendorID="1", tip_amount=None),
    payload(fare_amount="NaN"),
    payload(fare_amount=[1]),
    payload(fare_amount=""),
    payload(tpep_pickup_datetime="2024-02-30 10:00:00"),
    payload(tpep_pickup_datetime="2024-02-03 24:00:00"),
    payload(tpep_pickup_datetime="2024-02-03 23:59:60"),
    payload(tpep_pickup_datetime="2024-02-03T10:00:00"),
    payload(tpep_pickup_datetime="2024-02-03 10:00:00\n"),
    payload(tpep_pickup_datetime=1706954400),
    payload(tip_amount=None),
    payload().replace("Airport_fee", "airport_fee"),
    payload(fare_amount=float("nan")),
    payload().replace('"', "'"),
    payload()[:-1],
    payload()[:-1] + ",}",
    payload() + " x",
    payload() + "," + payload(),
    payload() + "]",
    f"[{payload()}]",
    "{}",
    "null",
    "7",
    "",
    None,
]
MESSAGES = [
    {
        "message_id": message_id,
        "arrived_at": at("2024-03-10 03:00") - dt.timedelta(hours=message_id % 3),
        "payload": text,
    }
    for message_id, text in enumerate(PAYLOADS)
]


def refuse(text):
    raise ValueError(text)


def parse_field_value(value, dtype):
    if dtype == BIGINT and type(value) is int and -(2**63) <= value < 2**63:
        return value
    if dtype == DOUBLE and type(value) in (int, float):
        return float(value)
    is_timestamp = dtype not in (BIGINT, DOUBLE) and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", str(value)
    )
    return (
        dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        if is_timestamp
        else refuse(value)
    )


def classify_payload(text):
    null_values = dict.fromkeys(CORE_COLUMNS)
    try:
        fields = json.loads(text, parse_constant=refuse)
    except (ValueError, TypeError):
        fields = None
    if not isinstance(fields, dict):
        return "malformed", null_values
    raw_values = {
        name.lower(): fields[name]
        for name in CORE_SOURCE_NAMES
        if fields.get(name) is not None
    }
    try:
        values = {
            name: parse_field_value(value, CORE_COLUMNS[name])
            for name, value in raw_values.items()
        }
    except ValueError:
        return "bad_field", null_values
    return (
        ("accepted", values)
        if len(values) == len(CORE_COLUMNS)
        else ("incomplete", null_values)
    )


def classify_messages(messages):
    deduplicated = {message["message_id"]: message for message in messages}.values()
    return [
        (m["message_id"], m["arrived_at"], *classify_payload(m["payload"]))
        for m in deduplicated
    ]


def expected_statuses(messages):
    return [
        (*metadata, *values.values())
        for *metadata, values in classify_messages(messages)
    ]


def expected_demand(messages):
    windows = defaultdict(list)
    hour = dt.timedelta(hours=1)
    for *_, status, values in classify_messages(messages):
        for slide in range(4 if status == "accepted" else 0):
            pickup = values["tpep_pickup_datetime"]
            start = (
                pickup.replace(minute=pickup.minute // 15 * 15, second=0)
                - slide * hour / 4
            )
            windows[start, start + hour, values["pulocationid"]].append(
                values["total_amount"]
            )
    return [(*key, len(amounts), sum(amounts)) for key, amounts in windows.items()]


def expected_routes(messages, known_routes):
    routes = defaultdict(list)
    for message_id, arrived_at, status, values in classify_messages(messages):
        if status == "accepted":
            routes[values["pulocationid"], values["dolocationid"]].append(
                (arrived_at, message_id)
            )
    return [
        (*route, *min(arrivals)[::-1], len(arrivals))
        for route, arrivals in routes.items()
        if route not in known_routes
    ]


class StreamHarness:
    """Feeds a streaming job two shuffled, optionally overlapping batches, restarting it for each."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.table = str(root / "table")
        self.progress = str(root / "progress")

    def deliver(self, records, schema, job, *job_args, overlap=True):
        records = random.Random(5).sample(records, len(records))
        half = len(records) // 2
        for batch in (records[:half], records[half // 2 if overlap else half :]):
            self.add(batch, schema)
            self.run(schema, job, *job_args)
        self.forget_last_commit()
        self.run(schema, job, *job_args)

    def add(self, records, schema):
        put(
            self.root / "inbox",
            f"{uuid.uuid4()}.parquet",
            make_arrow_table(records, schema),
        )

    def run(self, schema, job, *job_args):
        stream_df = self.spark.readStream.schema(schema).parquet(
            str(self.root / "inbox")
        )
        job(stream_df, *job_args, self.table, self.progress).awaitTermination()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash just after the sink write."""
        commits_dir = Path(self.progress, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_feed_queries_on_sample_data(spark, sample_dir):
    messages = read_records(sample_dir, "trip_feed")
    known_routes = set(
        rows(complete_trips(read_table(spark, sample_dir, "trips")), *ROUTE_COLUMNS)
    )
    assert_rows_equal(
        queries.stream_feed_ingest(spark, sample_dir), expected_statuses(messages)
    )
    assert_rows_equal(
        queries.stream_zone_demand(spark, sample_dir), expected_demand(messages)
    )
    assert_rows_equal(
        queries.stream_new_routes(spark, sample_dir),
        expected_routes(messages, known_routes),
    )


def test_fuzzed_payload_parsing_matches_strict_json_parser(spark):
    tokens = ["", " ", "\t", "\x00", "null", "true", "/**/", *"\"'\\{}[]:,.eE+-019"]
    fuzzed_payloads = generate_mutations(
        4, [payload(), payload(note=["ü", {"a": None}])], tokens, 5000
    )
    messages = [
        MESSAGES[0] | {"message_id": n, "payload": text}
        for n, text in enumerate(fuzzed_payloads)
    ]
    parsed_df = parse_messages(make_df(spark, messages, TRIP_FEED_SCHEMA))
    assert_rows_equal(parsed_df.drop("payload"), expected_statuses(messages))


def test_feed_ingest(spark, inbox, lake):
    inbox.deliver(MESSAGES, TRIP_FEED_SCHEMA, feed.ingest_feed, lake.silver)
    assert_rows_equal(
        feed.read_ingested(spark, lake.silver, inbox.table), expected_statuses(MESSAGES)
    )

    rejected = [
        (n, text)
        for n, text in enumerate(PAYLOADS)
        if classify_payload(text)[0] != "accepted"
    ]
    assert_rows_equal(
        spark.read.parquet(inbox.table).select("message_id", "payload"), rejected
    )
    build_gold(spark, lake.silver, lake.gold, 2024, lake.dead_letters)
    zone_fact_df = read_export(spark, lake.gold, ZONE_FACT)
    assert rows(zone_fact_df, "pulocationid", "total_trips") == [(10, 4), (300, 1)]


def test_zone_demand(spark, inbox):
    inbox.deliver(MESSAGES, TRIP_FEED_SCHEMA, feed.maintain_zone_demand)
    assert_rows_equal(
        feed.read_zone_demand(spark, inbox.table), expected_demand(MESSAGES)
    )


def test_upsert_retry_after_interrupted_copy_preserves_existing_rows(spark, tmp_path):
    path = tmp_path / "table"
    sink = base.upsert_by_day(str(path), ["id"], F.lit(dt.date(2024, 1, 1)))
    sink(spark.range(3).withColumn("value", F.lit("old")), 0)
    updates_df = spark.range(2, 4).withColumn("value", F.lit("new"))
    sink(updates_df, 1)
    for part_file in (path / "day=2024-01-01").iterdir():
        part_file.unlink()
    sink(updates_df, 1)
    stored_rows = rows(spark.read.parquet(str(path)), "id", "value")
    assert stored_rows == [(0, "old"), (1, "old"), (2, "new"), (3, "new")]


def test_new_routes(spark, inbox):
    known_trips_df = make_df(spark, [trip(pulocationid=300)])
    inbox.deliver(MESSAGES, TRIP_FEED_SCHEMA, feed.watch_new_routes, known_trips_df)
    assert_rows_equal(
        feed.read_new_routes(spark, inbox.table), expected_routes(MESSAGES, {(300, 20)})
    )


def test_late_message_merges_two_incidents(spark, inbox):
    def process_messages(*timestamps):
        messages = [
            {"message_id": str(t), "sent_at": t, "message_body": ""} for t in timestamps
        ]
        inbox.add(messages, DLQ_MESSAGES_SCHEMA)
        inbox.run(DLQ_MESSAGES_SCHEMA, monitoring.maintain_incidents)
        return rows(monitoring.read_incidents(spark, inbox.table))

    first, middle, last = (
        at(f"2024-01-01 {time}") for time in ("10:00", "10:05", "10:10")
    )
    assert process_messages(first, last) == [(first, first, 1), (last, last, 1)]
    assert process_messages(middle, last) == [(first, last, 3)]


def test_streaming_monthly_fact_matches_batch_result(spark, inbox):
    input_trips = awkward_tables.trips()
    inbox.deliver(input_trips, TRIPS_SCHEMA, trips.maintain_monthly_fact, overlap=False)
    expected = rows(facts.monthly_fact(complete_trips(make_df(spark, input_trips))))
    assert_rows_equal(trips.read_monthly_fact(spark, inbox.table), expected)


def test_new_bronze_files_are_cleansed_exactly_once(spark, inbox, lake):
    paths = (inbox.progress, lake.dead_letters)

    def process_new_files():
        query = trips.cleanse_file_stream(spark, lake.bronze, lake.silver, 2024, *paths)
        query.awaitTermination()
        return rows(layers.read_silver(spark, lake.silver), "source_key", "row_pos")

    source_table = to_source_table([trip(vendorid=None), trip()])
    for key in (FEBRUARY, "year=2023/month=01/a.parquet", "year=2024/a.parquet"):
        put(lake.bronze, key, source_table)
    put(lake.bronze, "year=2024/month=01/notes.txt", b"notes")
    assert process_new_files() == [(FEBRUARY, 1)]

    # Processed files are not read again, so truncating one has no effect.
    put(lake.bronze, FEBRUARY, b"")
    put(lake.bronze, JANUARY, source_table)
    assert process_new_files() == [(JANUARY, 1), (FEBRUARY, 1)]
    inbox.forget_last_commit()
    assert process_new_files() == [(JANUARY, 1), (FEBRUARY, 1)]
