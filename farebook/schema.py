"""Column names and schemas shared across jobs."""

from collections.abc import Mapping

MONTH = "file_month"
ISSUE = "issue_no"
VENDOR = "vendorid"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ORIGIN = "pulocationid"
DESTINATION = "dolocationid"
TOTAL = "total_amount"
METER = "meter_id"

ROUTE = (ORIGIN, DESTINATION)

# Pickup and drop-off timestamp column names for each fleet.
FLEET_TIMES = {
    "yellow": (PICKUP, DROPOFF),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

# Meter records have no ID, so refunds and amendments reference a trip by this natural key.
TRIP_KEY = (VENDOR, PICKUP, DROPOFF, *ROUTE)

# The published trip columns, followed by the month of the source file.
RAW_TRIP_SCHEMA = {
    VENDOR: "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    ORIGIN: "bigint",
    DESTINATION: "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    TOTAL: "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    MONTH: "string",
}

# Raw columns required to build the cleaned trip table, in that table's column order.
REQUIRED_COLUMNS = (
    VENDOR,
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    TOTAL,
)

CLEAN_TRIP_SCHEMA = {
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "payment_type": "int",
    "fare_amount": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    TOTAL: "double",
    "pickup_day": "int",
    "dropoff_day": "int",
}

# A vendor's correction or cancellation of one trip.
AMENDMENT_SCHEMA = {
    "amendment_id": "bigint",
    "amended_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "change_kind": "string",
    **{
        name: RAW_TRIP_SCHEMA[name]
        for name in (*TRIP_KEY, "payment_type", "tip_amount", TOTAL)
    },
    "note": "string",
}

DAILY_TOTAL_SCHEMA = {MONTH: "string", "day": "int", "sum_amount_by_day": "double"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
