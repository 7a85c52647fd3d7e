"""Test sketches, graph algorithms and models against exact results and holdout data."""

import bisect
import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlake.analytics import clusters, fares, forecasts, network, sketches
from meterlake.functions.dates import Span
from meterlake.operators.cleansing import complete_trips
from meterlake.queries import dashboards
from meterlake.queries.periods import HISTORY
from meterlake.sources.tables import read_table
from tests import awkward_tables
from tests.support import (
    assert_rows_equal,
    at,
    make_data_dir,
    data_root,
    make_df,
    with_row_positions,
    records,
    rows,
    trip,
    values,
)

PICKUP = "tpep_pickup_datetime"


class TripDataset:
    """A data directory with its complete trips collected in memory to compute exact results."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.trips = records(complete_trips(read_table(spark, folder, "trips")))
        self.routes = Counter(
            (t["pulocationid"], t["dolocationid"]) for t in self.trips
        )
        self.days = Counter((t["pulocationid"], t[PICKUP].date()) for t in self.trips)

    def zones_in(self, span):
        return {zone for zone, day in self.days if span.first <= day <= span.last}

    def series(self, zone, span):
        return [
            self.days[zone, span.first + dt.timedelta(days=n)] for n in range(span.days)
        ]


@pytest.fixture(scope="module")
def datasets(spark, sample_dir, tmp_path_factory):
    edge_case_dir = make_data_dir(
        tmp_path_factory.mktemp("awkward"), trips=awkward_tables.trips()
    )
    small_dir = os.path.join(data_root(), "sf0.001")
    return {
        name: TripDataset(spark, folder)
        for name, folder in (
            ("sample", sample_dir),
            ("small", small_dir),
            ("awkward", edge_case_dir),
        )
    }


@pytest.fixture(params=["sample", "awkward"])
def data(request, datasets):
    return datasets[request.param]


@pytest.fixture(params=["sample", "small"])
def realistic(request, datasets):
    return datasets[request.param]


def test_approx_fare_quantiles_are_within_rank_error(spark, data):
    fares_by_zone = defaultdict(list)
    for row in data.trips:
        bisect.insort(fares_by_zone[row["pulocationid"]], row["fare_amount"])
    result = rows(dashboards.approx_fare_quantiles(spark, data.folder))
    assert {zone: count for zone, count, *_ in result} == {
        z: len(f) for z, f in fares_by_zone.items()
    }
    for zone, count, *estimates in result:
        for quantile, fare in zip(sketches.FARE_QUANTILES.values(), estimates):
            min_rank = bisect.bisect_left(fares_by_zone[zone], fare) + 1
            max_rank = bisect.bisect_right(fares_by_zone[zone], fare)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * count + 1)
                <= quantile * count
                <= max_rank + (0.001 * count + 1)
            )


def test_approx_distinct_routes_are_within_five_percent(spark, data):
    routes_by_period = defaultdict(list)
    for row in data.trips:
        day = row[PICKUP].date()
        for period in (
            ("day", day),
            ("month", day.replace(day=1)),
            ("year", day.replace(month=1, day=1)),
        ):
            routes_by_period[period].append((row["pulocationid"], row["dolocationid"]))
    result = {
        (grain, start): metrics
        for grain, start, *metrics in rows(
            dashboards.approx_distinct_routes(spark, data.folder)
        )
    }
    assert result.keys() == routes_by_period.keys()
    for period, (count, estimate) in result.items():
        exact = len(set(routes_by_period[period]))
        assert count == len(routes_by_period[period]) and abs(estimate - exact) <= max(
            0.05 * exact, 2
        )


def assert_heavy_hitters(result_df, exact_counts, share, error):
    total = exact_counts.total()
    reported = {(a, b): (n, all_trips) for a, b, n, all_trips in rows(result_df)}
    assert {
        route for route, count in exact_counts.items() if count >= share * total
    } <= reported.keys()
    for route, (estimate, all_trips) in reported.items():
        assert all_trips == total and exact_counts[route] >= (share - 2 * error) * total
        assert abs(estimate - exact_counts[route]) <= error * total


def test_approx_busiest_routes_finds_heavy_hitters(spark, data, many_partitions):
    assert_heavy_hitters(
        dashboards.approx_busiest_routes(spark, data.folder), data.routes, 0.002, 0.0005
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    origin_expr = "if(id % 2 = 0, id, -bit_count(id))"
    trips_df = spark.range(200_000, numPartitions=8).selectExpr(
        "string(id % 7) source_key",
        "id row_pos",
        f"{origin_expr} pulocationid",
        "1L dolocationid",
    )
    exact_counts = Counter(rows(trips_df, "pulocationid", "dolocationid"))
    assert_heavy_hitters(
        sketches.find_frequent_routes(trips_df, share=0.02, error=0.005),
        exact_counts,
        0.02,
        0.005,
    )


def assert_stationary_distribution(result_df, route_counts):
    zone_index = {
        zone: index
        for index, zone in enumerate({zone for route in route_counts for zone in route})
    }
    flows = np.zeros((len(zone_index), len(zone_index)))
    for (origin, destination), count in route_counts.items():
        flows[zone_index[origin], zone_index[destination]] = count
    outflows = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflows > 0, flows / np.maximum(outflows, 1), 1 / len(zone_index)
    )
    exact_scores = np.linalg.solve(
        np.eye(len(zone_index)) - 0.85 * transition_matrix.T,
        np.full(len(zone_index), 0.15 / len(zone_index)),
    )

    scores = rows(result_df)
    assert len(scores) == len(zone_index) and math.isclose(
        sum(row[3] for row in scores), 1
    )
    for zone, pickups, dropoffs, score in scores:
        index = zone_index[zone]
        assert (pickups, dropoffs) == (flows[index].sum(), flows[:, index].sum())
        assert score == pytest.approx(exact_scores[index], rel=1e-4)


def test_zone_importance_matches_stationary_distribution(spark, data):
    assert_stationary_distribution(
        dashboards.zone_importance(spark, data.folder), data.routes
    )


def make_route_trips_df(spark, routes):
    return make_df(
        spark,
        with_row_positions(trip(pulocationid=a, dolocationid=b) for a, b in routes),
    )


def test_zone_pagerank_handles_chains_and_cycles(spark):
    routes = [
        *((zone, zone + 1) for zone in range(30)),
        (50, 51),
        (51, 50),
        (52, 50),
        (60, 60),
    ]
    assert_stationary_distribution(
        network.compute_zone_pagerank(make_route_trips_df(spark, routes)),
        Counter(routes),
    )


def test_service_areas_handle_long_chains_and_cycles(spark):
    chain = [(zone, zone + 1) for zone in range(1, 140)]
    cycle = [(200 + n, 200 + (n + 1) % 37) for n in range(37)]
    areas_df = network.find_service_areas(
        make_route_trips_df(spark, [*chain, *cycle, (150, 210), (300, 300)])
    )
    assert rows(areas_df.select("area_id", "area_zones").distinct()) == [
        (1, 140),
        (150, 38),
        (300, 1),
    ]


def test_clusters_converge_and_beat_peak_quarter_of_day_baseline(spark, data):
    counts_by_zone = defaultdict(lambda: np.zeros(24))
    for row in data.trips:
        counts_by_zone[row["pulocationid"]][row[PICKUP].hour] += 1
    result = rows(dashboards.zone_demand_clusters(spark, data.folder))
    assert {zone: total for zone, total, *_ in result} == {
        z: c.sum() for z, c in counts_by_zone.items()
    }
    hourly_counts = np.array([counts_by_zone[zone] for zone, *_ in result])
    profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)

    def compute_squared_distances(labels):
        centroids = {
            label: profiles[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_dist = (
            (profiles - np.array([centroids[label] for label in labels])) ** 2
        ).sum(axis=1)
        return assigned_dist, np.min(
            [((profiles - c) ** 2).sum(axis=1) for c in centroids.values()], axis=0
        )

    labels = np.array([row[2] for row in result])
    assigned_dist, nearest_dist = compute_squared_distances(labels)
    assert set(labels) <= {0, 1, 2, 3}
    assert [row[3] for row in result] == pytest.approx(assigned_dist, abs=1e-12)
    assert assigned_dist == pytest.approx(nearest_dist, abs=1e-9)
    baseline_dist, _ = compute_squared_distances(
        hourly_counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert assigned_dist.sum() <= baseline_dist.sum() + 1e-9

    shuffled_df = complete_trips(read_table(spark, data.folder, "trips")).repartition(7)
    assert rows(clusters.cluster_zones_by_demand(shuffled_df)) == result


def test_demand_smoothing_matches_reference_recurrence(spark, data):
    expected = []
    for zone in data.zones_in(HISTORY):
        counts = data.series(zone, HISTORY)
        level = sum(counts[:7]) / 7
        seasonal = [count - level for count in counts[:7]]
        for day, count in list(enumerate(counts))[7:]:
            level = 0.1 * (count - seasonal[day % 7]) + 0.9 * level
            seasonal[day % 7] = 0.1 * (count - level) + 0.9 * seasonal[day % 7]
        for day in range(HISTORY.days, HISTORY.days + 7):
            expected.append(
                (
                    zone,
                    HISTORY.first + dt.timedelta(days=day),
                    level,
                    level + seasonal[day % 7],
                )
            )
    assert_rows_equal(dashboards.demand_smoothing(spark, data.folder), expected)


def test_demand_forecast_is_competitive_with_baselines_on_holdout_month(
    spark, realistic
):
    train_span = Span(HISTORY.first, dt.date(2024, 11, 30))
    history = {
        zone: realistic.series(zone, train_span)
        for zone in realistic.zones_in(train_span)
    }
    result = rows(dashboards.zone_demand_forecast(spark, realistic.folder))
    assert len(result) == 31 * len(history)
    assert all(
        actual == realistic.days[zone, day] and predicted >= 0
        for zone, day, actual, predicted in result
    )

    def rmse(predictions):
        return math.dist(
            predictions, [actual for _, _, actual, _ in result]
        ) / math.sqrt(len(result))

    model_rmse = rmse([predicted for *_, predicted in result])
    assert model_rmse <= 0.9 * rmse(
        [history[zone][-7:][(day.day - 1) % 7] for zone, day, *_ in result]
    )
    assert model_rmse <= 1.02 * rmse([np.mean(history[zone]) for zone, *_ in result])


@pytest.mark.parametrize("model", ["demand", "fares"])
def test_predictions_are_independent_of_row_order(
    spark, sample_dir, many_partitions, model
):
    def predict(trips_df):
        if model == "fares":
            return rows(fares.predict_holdout_fares(trips_df, dt.date(2024, 10, 1)))
        train_span = Span(HISTORY.first, dt.date(2024, 11, 30))
        return rows(forecasts.forecast_zone_demand(trips_df, train_span, HISTORY.last))

    trips_df = complete_trips(read_table(spark, sample_dir, "trips"))
    assert predict(trips_df.repartition(7)) == predict(trips_df)


def test_holdout_trips_do_not_leak_into_demand_forecast(spark):
    def forecast(trips):
        train_span = Span(dt.date(2024, 1, 1), dt.date(2024, 1, 31))
        last_day = dt.date(2024, 2, 7)
        result_df = forecasts.forecast_zone_demand(
            make_df(spark, with_row_positions(trips)), train_span, last_day
        )
        return result_df.drop("actual_trips")

    holdout_trips = [
        trip(tpep_pickup_datetime=at("2024-02-02"), pulocationid=z)
        for z in (10, 10, 11)
    ]
    assert_rows_equal(forecast([trip(), *holdout_trips]), rows(forecast([trip()])))


def test_demand_forecast_is_robust_to_outlier_day(spark):
    train_span = Span.of_years(2023, 2023)
    days = [at("2023-01-01") + dt.timedelta(days=n) for n in range(train_span.days)]
    pickups = days * 5 + [at("2023-01-09")] * 5000
    trips_df = make_df(
        spark,
        with_row_positions(trip(tpep_pickup_datetime=pickup) for pickup in pickups),
    )
    forecast_df = forecasts.forecast_zone_demand(
        trips_df, train_span, dt.date(2024, 1, 14)
    )
    assert values(forecast_df, "forecast_trips") == pytest.approx([5] * 14, rel=0.15)


def test_demand_forecast_tracks_level_shifts(spark):
    train_span = Span(HISTORY.first, dt.date(2024, 11, 30))
    shift_date = dt.date(2024, 9, 1)
    levels = {1: (0, 1000), 2: (100, 300), 3: (200, 0), 4: (50, 50)}
    days = [train_span.first + dt.timedelta(days=n) for n in range(train_span.days)]
    counts = [
        (zone, day, level[day >= shift_date])
        for zone, level in levels.items()
        for day in days
    ]
    counts = spark.createDataFrame(counts, "pulocationid long, date date, trips long")
    forecast_df = forecasts.predict_expected_demand(
        counts.filter("trips > 0"), train_span, HISTORY.last
    )
    for zone, _, predicted in rows(forecast_df):
        assert predicted == pytest.approx(levels[zone][1], rel=0.05, abs=0.5)


def test_outlook_prediction_intervals_cover_holdout_months(spark, datasets):
    sample = datasets["sample"]
    trips_df = complete_trips(read_table(spark, sample.folder, "trips"))
    outlook = records(
        forecasts.forecast_monthly_totals(
            trips_df, Span(HISTORY.first, dt.date(2024, 7, 31)), months=5
        )
    )
    actual = {"trips": Counter(), "revenue": Counter()}
    for row in sample.trips:
        for zone in (row["pulocationid"], None):
            actual["trips"][zone, row[PICKUP].year, row[PICKUP].month] += 1
            actual["revenue"][zone, row[PICKUP].year, row[PICKUP].month] += row[
                "total_amount"
            ]

    def get_actual(row, measure):
        return actual[measure][row["pulocationid"], row["year"], row["month"]]

    overall_rows = [row for row in outlook if row["series"] == "all"]
    assert len(overall_rows) == 5
    for measure in actual:
        within_interval = [
            row[f"{measure}_low"] <= get_actual(row, measure) <= row[f"{measure}_high"]
            for row in outlook
        ]
        assert 0.85 <= np.mean(within_interval) <= 0.98
        errors = [
            abs(row[f"forecast_{measure}"] / get_actual(row, measure) - 1)
            for row in overall_rows
        ]
        assert np.mean(errors) < 0.08


def test_outlook_is_finite_and_zone_forecasts_sum_to_total(spark, data):
    outlook = records(dashboards.monthly_demand_outlook(spark, data.folder))
    assert len(outlook) == 12 * (len(data.zones_in(HISTORY)) + 1)
    totals = Counter()
    for row in outlook:
        for measure in ("trips", "revenue"):
            low = row[f"{measure}_low"]
            high = row[f"{measure}_high"]
            assert -math.inf < low <= row[f"forecast_{measure}"] <= high < math.inf
        totals[row["series"]] += row["forecast_trips"]
    assert totals["zone"] == pytest.approx(totals["all"])


def test_fare_model_beats_median_baseline(spark, realistic):
    metered_trips = [
        t for t in realistic.trips if t["fare_amount"] > 0 and t["trip_distance"] > 0
    ]
    train_fares = [
        t["fare_amount"] for t in metered_trips if t[PICKUP] < at("2024-10-01")
    ]
    result = rows(
        dashboards.fare_model(spark, realistic.folder), "fare_amount", "predicted_fare"
    )
    actual, predicted = np.array(result).T
    assert len(actual) == len(metered_trips) - len(train_fares)
    assert np.median(abs(predicted - actual)) <= 0.25 * np.median(
        abs(np.median(train_fares) - actual)
    )


def test_fare_prediction_depends_only_on_features(spark):
    train_trips = [trip(fare_amount=fare) for fare in (10.0, 10.0, 10.0, 10.0, 100.0)]
    holdout_pickup = {"tpep_pickup_datetime": at("2024-10-01")}
    holdout_trips = [
        trip(**holdout_pickup, fare_amount=999.0),
        trip(**holdout_pickup, trip_distance=1e300, pulocationid=5),
    ]
    result_df = fares.predict_holdout_fares(
        make_df(spark, with_row_positions(train_trips + holdout_trips)),
        dt.date(2024, 10, 1),
    )
    assert values(result_df, "predicted_fare") == pytest.approx([10, 10], rel=0.005)
