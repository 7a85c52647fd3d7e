"""Tests for storing deduplicated trips. All trips are synthetic."""

from meterlake.operators.suspect_trips import distinct_trips
from meterlake.plans.silver import store_distinct_trips
from meterlake.runtime import settings_unless_set
from tests.event_log import event_log
from tests.support import FEBRUARY, JANUARY, NAN, make_df, records, rows, trip


def test_unique_trips_skip_aggregation(spark, tmp_path):
    input_rows = [trip(JANUARY, n, total_amount=float(n)) for n in range(500)] + [
        trip(FEBRUARY)
    ]
    with event_log(spark, tmp_path / "events") as log:
        deduped_df = store_distinct_trips(
            make_df(spark, input_rows), str(tmp_path / "distinct")
        )
    assert log.most_groups_by("airport_fee") == 2
    assert rows(deduped_df.groupBy("copies", "files").count()) == [
        (1, 1, 499),
        (2, 2, 1),
    ]


def test_skewed_duplicates_are_split_across_tasks(spark, tmp_path, many_partitions):
    input_rows = [trip(JANUARY, n, total_amount=float(min(n, 20))) for n in range(6000)]
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    trips_df = make_df(spark, input_rows).repartition(4)
    with settings_unless_set(spark, thresholds), event_log(
        spark, tmp_path / "events"
    ) as log:
        deduped_df = store_distinct_trips(trips_df, str(tmp_path / "distinct"))
    skew_joins = " ".join(
        s["simpleString"] for s in log.steps() if "skew=true" in s["nodeName"]
    )
    assert "LeftAnti" in skew_joins and "LeftSemi" in skew_joins
    assert rows(deduped_df.filter("copies > 1"), "row_pos", "copies") == [(20, 5980)]


def test_stored_trips_match_full_deduplication_on_edge_cases(
    spark, tmp_path, many_partitions
):
    null_trip = dict.fromkeys(trip())
    edge_cases = [
        *[null_trip] * 2,
        *[trip(JANUARY, 0, total_amount=1.0)] * 2,
        trip(None, 1, total_amount=NAN),
        trip(JANUARY, None, total_amount=-NAN),
        trip(JANUARY, 2, total_amount=None),
        trip(JANUARY, 3, total_amount=-0.0),
        trip(FEBRUARY, 3, total_amount=0.0),
        trip(JANUARY, 4, total_amount=2.0, extra=-0.0, mta_tax=NAN),
        trip(JANUARY, 5, store_and_fwd_flag="n"),
        trip(JANUARY, 5, store_and_fwd_flag=None),
        trip(JANUARY, 6, pulocationid=None, dolocationid=7),
        trip(JANUARY, 7, pulocationid=7, dolocationid=None),
    ]
    for input_rows, expected_count in ((edge_cases, 10), ([], 0)):
        trips_df = make_df(spark, input_rows)
        stored_rows = records(
            store_distinct_trips(trips_df, str(tmp_path / "distinct"))
        )
        assert sorted(map(repr, stored_rows)) == sorted(
            map(repr, records(distinct_trips(trips_df)))
        )
        assert len(stored_rows) == expected_count
