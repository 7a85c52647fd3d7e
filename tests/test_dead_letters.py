"""Test dead-letter queue decoding against Python's ``ast.literal_eval`` and ``json.loads``."""

import ast
import json
import random
import re
import warnings
from collections import defaultdict
from pathlib import Path

import pytest

from meterlake.operators.dead_letters import decode_dead_letters
from meterlake.plans.dead_letter_import import import_dead_letter_queue
from meterlake.queries import monitoring as queries
from meterlake.schemas import DLQ_MESSAGES_SCHEMA
from tests.support import (
    assert_rows_equal,
    at,
    make_data_dir,
    make_df,
    simulate_uncommitted_write,
    generate_mutations,
    read_records,
    rows,
)

KEY = "bronze/year=2024/month=01/bronze/é's.parquet"

# Synthetic edge-case and malformed messages.
MESSAGE_BODIES = [
    repr({"bronze_key": KEY, "error_message": "first"}),
    repr({"error_message": 'it\'s "both"\n\t\\n', "bronze_key": KEY}),
    repr({"bronze_key": "bronze/unlisted", "error_message": ""}),
    repr({"silver_key": "silver/x", "error_message": "{'errorMessage': 'inner'}"}),
    repr({"bronze_key": "error_message", "error_message": "bronze_key"}),
    repr({"errorMessage": "\\ \x00 \x7f \u2028 \ufeff \U000e0001 😀" * 3000}),
    r"{'errorMessage': '\101\7\0 \a\b\f\v\r \q \/ \8 \u00fc \U0001F600 \N{DIGIT ONE}'}",
    "{'errorMessage': 'joined \\\nline'}",
    ' {\n"errorMessage"\t:"double" , } \n',
    r"{'error\x4dessage': 'escaped name'}",
    json.dumps({"Cause": 'a/b ü 😀 " \\ \n', "Error": "Timeout"}),
    r'{"Error": "", "Cause": "\/"}',
    "{'Error': 'single', 'Cause': 'quotes'}",
    '{"Error": "trailing", "Cause": "comma",}',
    '{"Error": "number", "Cause": 5}',
    '{"Error": "a", "Cause": "b", "More": "c"}',
    '{"Error": "a", "Cause": "b"} more',
    "{'errorMessage': None}",
    "{'errorMessage': 'raw\nbreak'}",
    r"{'errorMessage': 'short \x4'}",
    r"{'errorMessage': 'too high \U00110000'}",
    "{'ErrorMessage': 'case'}",
    "{'bronze_key': 'alone'}",
    "{'bronze_key': 'a', 'silver_key': 'b', 'error_message': 'c'}",
    "{'bronze_key': 'a', 'error_message': 'cut of",
    "{'errorMessage': __import__('os').getcwd()}",
    "{}",
    "",
]


def generate_random_bodies():
    valid_bodies = [body for body in MESSAGE_BODIES[:12] if len(body) < 200]
    yield from generate_mutations(1, valid_bodies, ["", " ", *"'\"\\{}:,nx7"], 1500)
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choices("'\"\\\n{}:, xuUN07é😀\x01", k=rng.randrange(12)))
        body = repr({"silver_key": text, "error_message": text[::-1]})
        yield body if rng.random() < 0.7 else body[: rng.randrange(len(body))]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    messages = [
        {
            "message_id": f"m{index}",
            "sent_at": at("2024-03-10 02:30"),
            "message_body": body,
        }
        for index, body in enumerate([*MESSAGE_BODIES, *generate_random_bodies()])
    ]
    modified_by_key = {
        KEY: "2024-01-01",
        KEY.replace("bronze/", "silver/"): "2024-04-01",
        "silver/x": "2024-04-01",
    }
    objects = [
        {"object_key": k, "size_bytes": 1, "modified_at": at(t)}
        for k, t in modified_by_key.items()
    ]
    return make_data_dir(
        tmp_path_factory.mktemp("queue"),
        dlq_messages=messages * 2,
        lake_objects=objects,
    )


def sanitize_surrogates(text):
    """Combine surrogate pairs and replace lone surrogates, which UTF-8 cannot encode, with "?"."""
    combined = text.encode("utf-16", "surrogatepass").decode("utf-16", "surrogatepass")
    return combined.encode("utf-8", "replace").decode()


def parse_text_record(parser, body):
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            record = parser(body)
    except (ValueError, SyntaxError):
        return {}
    is_string_dict = isinstance(record, dict) and all(
        isinstance(v, str) for v in record.values()
    )
    return (
        {name: sanitize_surrogates(value) for name, value in record.items()}
        if is_string_dict
        else {}
    )


def decode(body):
    literal_record = parse_text_record(ast.literal_eval, body)
    json_record = parse_text_record(json.loads, body)
    for stage in ("bronze", "silver"):
        if literal_record.keys() == {f"{stage}_key", "error_message"}:
            return (
                stage,
                literal_record[f"{stage}_key"],
                literal_record["error_message"],
            )
    if literal_record.keys() == {"errorMessage"}:
        return "ingest", None, literal_record["errorMessage"]
    if json_record.keys() == {"Error", "Cause"}:
        return "workflow", None, json_record["Cause"]
    return "unparsed", None, body


def letters(data_dir):
    messages = read_records(data_dir, "dlq_messages")
    return {
        (m["message_id"], *decode(m["message_body"]), m["sent_at"]) for m in messages
    }


def test_messages_are_decoded_and_deduplicated(spark, data_dir):
    assert_rows_equal(queries.dead_letter_table(spark, data_dir), letters(data_dir))


def test_decoding_combines_surrogate_pairs_and_replaces_lone_surrogates(spark):
    body = r'{"errorMessage": "\ud83d\ude00 \ud83d"}'
    message = {"message_id": "m", "sent_at": at("2024-01-01"), "message_body": body}
    decoded_df = decode_dead_letters(make_df(spark, [message], DLQ_MESSAGES_SCHEMA))
    assert rows(decoded_df, "stage", "error_message") == [("ingest", "😀 ?")]


def test_retry_list_assigns_action_to_each_failed_key(spark, data_dir):
    modified_by_key = {
        o["object_key"]: o["modified_at"]
        for o in read_records(data_dir, "lake_objects")
    }
    failures_by_key, expected = defaultdict(list), []
    for message_id, _, key, error, sent_at in letters(data_dir):
        if key is not None:
            failures_by_key[key].append((sent_at, message_id, error))
    for key, failures in failures_by_key.items():
        last_failed_at, _, last_error = max(failures)
        silver_modified_at = modified_by_key.get(
            key.replace("bronze/", "silver/"), last_failed_at
        )
        is_resolved = key.startswith("bronze/") and silver_modified_at > last_failed_at
        action = (
            "gone"
            if key not in modified_by_key
            else "resolved" if is_resolved else "retry"
        )
        expected.append((key, len(failures), last_failed_at, last_error, action))
    assert_rows_equal(queries.dead_letter_retry_list(spark, data_dir), expected)


def test_causes_group_errors_with_numbers_masked(spark, data_dir):
    failures_by_cause = defaultdict(list)
    for _, stage, key, error, sent_at in letters(data_dir):
        cause = re.sub(
            "[0-9]+", "#", error.rstrip(" \t\r\n").split("\n")[-1].strip(" ")
        )
        failures_by_cause[
            stage, "not a known message" if stage == "unparsed" else cause
        ].append((key, sent_at))
    expected = []
    for cause, failures in failures_by_cause.items():
        keys, timestamps = zip(*failures)
        expected.append(
            (
                *cause,
                len(failures),
                len(set(keys) - {None}),
                min(timestamps),
                max(timestamps),
            )
        )
    assert_rows_equal(queries.dead_letter_causes(spark, data_dir), expected)


def test_append_does_not_commit_files_left_by_killed_write(spark, lake):
    message = {"message_id": "m", "sent_at": at("2024-01-01"), "message_body": "ping"}
    messages_df = make_df(spark, [message], DLQ_MESSAGES_SCHEMA)
    simulate_uncommitted_write(
        lake.dead_letters.path, decode_dead_letters(messages_df).toArrow()
    )
    import_dead_letter_queue(messages_df, lake.dead_letters)
    assert lake.dead_letters.read().count() == 1


def test_import_is_idempotent_and_table_supports_streaming_and_export(
    spark, lake, tmp_path
):
    message = {
        "message_id": "m",
        "sent_at": at("2024-03-10 02:30:00.000001"),
        "message_body": "ping",
    }
    for _ in range(2):
        import_dead_letter_queue(
            make_df(spark, [message], DLQ_MESSAGES_SCHEMA),
            lake.dead_letters,
            str(tmp_path / "json"),
        )
    lines = [
        line for part in Path(tmp_path / "json").glob("part-*") for line in part.open()
    ]
    assert [json.loads(line) for line in lines] == [
        {
            "message_id": "m",
            "stage": "unparsed",
            "source_key": None,
            "error_message": "ping",
            "failed_at": "2024-03-10T02:30:00.000001",
        }
    ]

    lake.dead_letters.record("bronze", {KEY: "broken"})
    writer = lake.dead_letters.read_stream().writeStream.trigger(availableNow=True)
    query = writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "copy")), "stage") == [
        ("bronze",),
        ("unparsed",),
    ]
