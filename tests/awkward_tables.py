"""Small synthetic test datasets that cover edge cases."""

import datetime as dt
import random

from meterlake.functions.lake_keys import landing_key
from meterlake.schemas import DOUBLE, TRIP_COLUMNS
from tests.support import INF, NAN, at, trip

SOURCE_KEYS = [
    *(landing_key(2024, month) for month in (1, 2, 3, 6)),
    landing_key(2023, 12),
    "year=2024/month=02/yellow_tripdata_2024-02_v2.parquet",
    "year=2024/month=03/YELLOW.PARQUET",
    "year=2024/month=4/unpadded.parquet",
    "year=2024/late/month=05/dépôt [1] 100%+.parquet",
    "year=2024/no_month.parquet",
    "year=20245/month=01/a.parquet",
    "loose.parquet",
]
_TIMESTAMPS = [
    "2023-01-01 00:00:00",
    "2023-12-31 23:59:59.999999",
    "2024-02-29 12:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "2031-05-17 10:00:00",
]


def trips():
    """Generate trips, a third duplicating one trip or its refund. Row positions exceed 32 bits."""
    rng = random.Random(7)
    positions = dict.fromkeys(SOURCE_KEYS, -70)
    rows = []
    for _ in range(900):
        key = rng.choice(SOURCE_KEYS)
        positions[key] += rng.choice([1, 1, 1, 1, 2, 63, 64, 2**33])
        if rng.random() < 1 / 3:
            rows.append(
                trip(key, positions[key], total_amount=rng.choice([17.0, 17.0, -17.0]))
            )
            continue
        if rng.random() < 0.3:
            pickup = at(rng.choice(_TIMESTAMPS))
        else:
            pickup = at("2023-01-01") + dt.timedelta(
                minutes=rng.randrange(731 * 24 * 60)
            )
        row = trip(
            key,
            positions[key],
            vendorid=rng.choice([1, 2]),
            tpep_pickup_datetime=pickup,
            tpep_dropoff_datetime=pickup + dt.timedelta(minutes=rng.randrange(-5, 90)),
            pulocationid=rng.choice([1, 2, 3, 10, -4, 2**40]),
            dolocationid=rng.choice([1, 2, 20, 77]),
            store_and_fwd_flag=rng.choice(["N", "Y", "", "n "]),
            fare_amount=rng.choice([5.0, 7.5, 10.0, 10.0, 30.0, 95.5, 0.0, -10.0]),
            total_amount=rng.choice([17.0, 17.004, 17.01, 12.0, 0.0, -17.0]),
            tolls_amount=rng.choice([0.0, -0.0]),
        )
        for name in rng.sample(list(TRIP_COLUMNS), rng.choice([0, 0, 0, 1, 2])):
            row[name] = (
                rng.choice([None, NAN, INF, -INF])
                if TRIP_COLUMNS[name] == DOUBLE
                else None
            )
        rows.append(row)
    rows.append(
        trip("year=2024/month=06/z_without_complete_rows.parquet", passenger_count=None)
    )
    rows.append(trip("year=2024/zz/month=12/last.parquet", 5))
    rng.shuffle(rows)
    return rows


def lake_objects():
    keys = [
        "bronze/" + landing_key(2024, 1),
        "silver/" + landing_key(2024, 1),
        "bronze/" + landing_key(2024, 2) + ".tmp",
        "bronze/" + landing_key(2024, 3),
        "silver/" + landing_key(2024, 3),
        "BRONZE/" + landing_key(2024, 6),
        "bronze/year=2024/month=01/bronze/dépôt (copy).parquet",
        "silver/year=2024/month=01/silver/dépôt (copy).parquet",
        "bronze/year=2024/month=1/a.parquet",
        "bronze/year=2024/month=٠١/a.parquet",
        "bronze/year=2024/month=05",
        "gold/",
        "gold/TIME_DIMENSION/Total_Aggregated.csv",
        "gold/temp/x.bin",
        "Gold/time_dimension.csv",
        "no-layer",
        "/leading-slash",
    ]
    modified_times = [
        at("2024-05-01"),
        at("2024-05-01"),
        at("2024-04-01"),
        at("2024-06-01"),
    ]
    return [
        {
            "object_key": key,
            "size_bytes": index % 3 * 2**33,
            "modified_at": modified_times[index % 4],
        }
        for index, key in enumerate(keys)
    ]


def dlq_messages():
    offset_seconds = [0, 0, 300, 600.000001, 899, 1199, 1500, 1799.5, 2099.5, 86400]
    start = at("2024-03-10 01:50:00")
    messages = [
        {
            "message_id": f"m{index}",
            "sent_at": start + dt.timedelta(seconds=offset),
            "message_body": "ping",
        }
        for index, offset in enumerate(offset_seconds)
    ]
    return messages + messages[2:4]
