"""Small synthetic tables that combine boundary values and dirty data."""

import math
import random
from datetime import timedelta

from farebook.schema import (
    AMENDMENT_SCHEMA,
    DROPOFF,
    PICKUP,
    RAW_TRIP_SCHEMA,
    REQUIRED_COLUMNS,
    TRIP_KEY,
)
from tests.support import NAN, make_amendment, at, make_trip, write_file

_GREEN_NAMES = {PICKUP: "lpep_pickup_datetime", DROPOFF: "lpep_dropoff_datetime"}
_GREEN_TYPES = {
    "passenger_count": "bigint",
    "ratecodeid": "double",
    "payment_type": "double",
}

COLUMNS = {
    "yellow_trips": RAW_TRIP_SCHEMA,
    "yellow_reissues": RAW_TRIP_SCHEMA | {"issue_no": "int"},
    "green_trips": {
        _GREEN_NAMES.get(name, name): _GREEN_TYPES.get(name, dtype)
        for name, dtype in reversed(RAW_TRIP_SCHEMA.items())
        if name != "airport_fee"
    },
    "trip_files": {
        "file_month": "string",
        "issue_no": "int",
        "published_at": "timestamp_ntz",
    },
    "trip_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "file_month": "string",
    },
    "trip_amendments": AMENDMENT_SCHEMA,
    "meter_trips": {"meter_id": "bigint"}
    | {name: RAW_TRIP_SCHEMA[name] for name in TRIP_KEY},
    "taxi_zones": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
}

# (timestamp, file month) pairs covering DST transitions, midnights, month ends and clock errors.
_BASE_TIMES = [
    ("2023-11-05 01:00", "2023-11"),
    ("2023-11-05 01:55", "2023-11"),
    ("2023-11-12 00:00", "2023-11"),
    ("2023-12-01 00:00", "2023-11"),
    ("2023-12-01 00:00", "2023-12"),
    ("2023-12-10 00:00", "2023-12"),
    ("2024-01-01 00:00", "2023-12"),
    ("2024-01-01 00:00", "2024-01"),
    ("2024-03-01 00:00", "2024-03"),
    ("2024-03-10 02:00", "2024-03"),
    ("2024-03-18 00:00", "2024-03"),
    ("1970-01-01 00:00", "2024-01"),
    ("2081-11-02 01:30", "2024-03"),
]
_OFFSETS = [0, 0, 1, 5, 6, 10, 300, 301, 900, 901, 1800, 3600, 3601, 10801, 18002]
_DURATIONS = [
    -1800,
    0,
    1,
    59,
    60,
    300,
    600,
    600,
    605,
    606,
    3600,
    21600,
    21601,
    86400,
    86401,
]
_EDGE_CASE_DOUBLES = [None, NAN, math.inf, -math.inf, 0.0, -0.0]
_EDGE_CASE_DISTANCES = [*_EDGE_CASE_DOUBLES, 20.0, 100.0, 500.0, 500.01]


def write_empty_tables(output_dir):
    for name, columns in COLUMNS.items():
        write_file(output_dir / f"{name}.parquet", [], columns)
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)
    yellow_trips = _trips(rng, 1500)
    tables = {
        "yellow_trips": yellow_trips,
        "yellow_reissues": _make_reissues(rng, yellow_trips),
        "green_trips": [_to_green_record(rng, record) for record in _trips(rng, 100)],
        "trip_files": _make_issue_listing(),
        "trip_csv_lines": _make_csv_lines(rng),
        "trip_amendments": _make_amendments(rng, yellow_trips),
        "taxi_zones": _make_zones(),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        write_file(output_dir / f"{name}.parquet", records, COLUMNS[name])
    # Meter 0 represents the factory-default ID that many meters share.
    meter_trips = [
        record | {"meter_id": rng.choice([0] * 20 + [*range(40)])}
        for record in yellow_trips + yellow_trips[::3]
    ]
    write_file(output_dir / "meter_trips.parquet", meter_trips, COLUMNS["meter_trips"])
    return str(output_dir)


def _trips(rng, count):
    def sample_value(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    def sample_zone():
        return sample_value([1, 1, 1, 2, 2, 3], [None, 4, 5, 0, -7, 2**53 + 1, 2**53])

    records = []
    for _ in range(count):
        base_time, month = rng.choice(_BASE_TIMES)
        pickup_time = at(base_time) + timedelta(
            seconds=rng.choice(_OFFSETS) * rng.choice([-1, 1])
        )
        fare = sample_value(
            [10.1, 10.1, 10.2, 12.35],
            [*_EDGE_CASE_DOUBLES, 0.01, 500.0, 999999999.99, -3.3],
        )
        tip = sample_value([0.0, 1.01, 2.0, 2.47], [*_EDGE_CASE_DOUBLES, -1.0, 700.0])
        record = make_trip(
            pickup_time,
            sample_value(_DURATIONS, [None, 600]),
            (sample_zone(), sample_zone()),
            vendorid=sample_value([1, 2, 2, 2], [None, 6, 2**40]),
            passenger_count=sample_value(
                [1.0, 2.0], [*_EDGE_CASE_DOUBLES, 1.9, 9.0, 9.5, 10.0, -0.5, 3e9]
            ),
            trip_distance=sample_value([0.5, 1.0, 2.0, 4.99], _EDGE_CASE_DISTANCES),
            store_and_fwd_flag=sample_value(["N"], [None, "", "n", "Y "]),
            payment_type=sample_value([1, 1, 2], [None, 0, 3, 4, 2**32 + 1]),
            fare_amount=fare,
            tip_amount=tip,
            mta_tax=sample_value([0.0, 0.5], _EDGE_CASE_DOUBLES),
            total_amount=sample_value(
                [round((fare or 0) + min(tip or 0, 0), 2), 12.1], _EDGE_CASE_DOUBLES
            ),
            file_month=month,
        )
        record[PICKUP] = sample_value([pickup_time], [pickup_time, pickup_time, None])
        records.append(record)
        if rng.random() < 0.1:
            records += [record, record | {"file_month": "2024-03"}]
        if rng.random() < 0.1 and record["total_amount"]:
            records += [
                record | {"total_amount": -record["total_amount"]}
            ] * rng.choice([1, 2])
    # Add a month with only null values and a vendor with no valid totals.
    records.append(dict.fromkeys(RAW_TRIP_SCHEMA) | {"file_month": "2024-05"})
    records.append(make_trip(vendorid=7, total_amount=NAN))
    return records


def _to_green_record(rng, record):
    overrides = {
        "passenger_count": rng.choice([None, 1, 2**31]),
        "payment_type": rng.choice(
            [*_EDGE_CASE_DOUBLES, 1.9, -2147483648.5, 2147483648.0]
        ),
    }
    return {
        _GREEN_NAMES.get(name, name): value for name, value in record.items()
    } | overrides


def _make_issue_listing():
    issues = [
        ("2023-11", 1, "2023-12-20 00:00"),
        ("2023-11", 2, "2024-03-01 09:00"),
        ("2023-12", 1, "2024-02-20 23:59:59"),
        ("2023-12", 2, "2024-02-21 00:00"),
        ("2023-12", 4, "2024-02-21 08:00"),
        ("2024-01", 2, "2024-02-20 10:00"),
        ("2024-01", 1, "2024-03-01 10:00"),
        ("2024-02", 2, "2024-03-01 11:00"),
    ]
    return [
        {"file_month": m, "issue_no": n, "published_at": at(time)}
        for m, n, time in issues
    ]


def _make_reissues(rng, original_trips):
    def make_issue(month, issue_no, exclude_day=None):
        return [
            record | {"issue_no": issue_no}
            for record in original_trips
            if record["file_month"] == month
            and getattr(record[PICKUP], "day", 0) != exclude_day
        ]

    sampled = [
        record
        for record in make_issue("2024-01", 2, exclude_day=15)
        if rng.random() < 0.9
    ]
    added = [
        make_trip("2024-01-20 10:00", issue_no=2),
        make_trip(file_month="2024-02", issue_no=2),
    ]
    unlisted = make_issue("2024-03", 2, exclude_day=10) + make_issue(
        "2023-12", 3, exclude_day=1
    )
    return (
        make_issue("2023-12", 2, exclude_day=10)
        + make_issue("2023-12", 4)
        + sampled
        + added
        + unlisted
    )


def _make_amendments(rng, trips):
    target_trips = rng.sample(trips, 120) + _trips(rng, 20)
    records = []
    for amendment_id in range(300):
        record = make_amendment(amendment_id, rng.choice(target_trips))
        delay = timedelta(seconds=rng.choice([-1, 0, 60, 7 * 86400, 7 * 86400 + 1]))
        record |= {
            "amended_at": rng.choice(
                [None, at("2024-04-01 10:00"), at("2024-04-02 10:00")]
            ),
            "received_at": (record[DROPOFF] or at("2024-04-01")) + delay,
            "change_kind": rng.choice(["correct", "correct", "void", "VOID", None]),
            "payment_type": rng.choice([None, 2]),
            "tip_amount": rng.choice([None, 3.0, NAN]),
            "total_amount": rng.choice([None, 20.0, NAN]),
            "note": rng.choice(
                [None, "", "  padded ", "two\nlines", "reçu", "x" * 20_000]
            ),
        }
        records += [record] * rng.choice([1, 1, 4])
    return records


def _make_zones():
    zones = [
        (1, "North", "Mill", "Core"),
        (2, "north", "Mill", "Airport"),
        (3, None, "", "airport"),
        (4, "Unknown", None, None),
        (9, "", "Quay", "Outer"),
    ]
    return [dict(zip(COLUMNS["taxi_zones"], zone)) for zone in zones]


def _make_csv_lines(rng):
    """Generate the lines of synthetic, deliberately malformed CSV files."""
    numbers = [
        "1",
        " 2.75\r",
        "-0.9",
        "007",
        "2147483648",
        "9007199254740993.5",
        "9" * 25,
    ]
    numbers += ["", "1.", ".5", "+1", "1e3", "NaN", '"4"', "\t5", "٣", "1d"]
    times = [
        "2023-09-01 10:00:00",
        " 2024-03-10 02:30:00\r",
        "2023-02-29 10:00:00",
        "2023-09-01",
    ]
    times += [
        "2023-09-01 24:00:00",
        "2023-09-01 23:59:60",
        "2023-09-01T10:00:00",
        "2023-9-1 1:0:0",
    ]
    required = list(REQUIRED_COLUMNS)
    columns_by_file = {
        "plain.csv": required,
        "shouted.csv": [f" {name.upper()}\r" for name in reversed(required)],
        "repeated.csv": ["", *required, "total_amount", "vendorid"],
        "dotted.csv": ["VENDORİD", *required[1:]],
        "short.csv": required[:-2],
    }
    lines = [("lonely.csv", 1, ",".join(required)), ("headless.csv", 2, "1,2")]
    lines += [("null.csv", 1, None), ("null.csv", 2, "1")]
    lines += [("bare.csv", 1, ""), ("bare.csv", 3, "1")]
    for file_name, columns in columns_by_file.items():
        header = ",".join(columns)
        body = [
            ",".join(
                rng.choice(times if "time" in c.lower() else numbers) for c in columns
            )
            for _ in range(60)
        ]
        body += [
            None,
            "",
            " \r",
            header,
            header + " ",
            body[0] + ",",
            body[1][:9],
            "x" * 12_000,
        ]
        lines += [
            (file_name, line_no, text)
            for line_no, text in enumerate([header, *body], start=1)
        ]
    return [dict(zip(COLUMNS["trip_csv_lines"], (*line, "2023-09"))) for line in lines]
