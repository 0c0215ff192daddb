"""Declared schemas of every table the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PARAM_VALUE = StructType(
    [StructField("string_value", StringType()), StructField("int_value", LongType())]
)
EVENT_PARAM = StructType([StructField("key", StringType()), StructField("value", PARAM_VALUE)])
GEO = StructType(
    [
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("city", StringType()),
    ]
)
ECOMMERCE = StructType([StructField("purchase_revenue", DoubleType())])
TRAFFIC_SOURCE = StructType(
    [
        StructField("manual_source", StringType()),
        StructField("manual_medium", StringType()),
        StructField("gclid", StringType()),
    ]
)

# Raw events as the analytics export delivers them; ``shard`` is the yyyyMMdd
# suffix of the daily delivery and stays text so range filters compare as text.
WEB_EVENTS = StructType(
    [
        StructField("event_date", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_name", StringType()),
        StructField("user_pseudo_id", StringType()),
        StructField("event_params", ArrayType(EVENT_PARAM)),
        StructField("geo", GEO),
        StructField("ecommerce", ECOMMERCE),
        StructField("collected_traffic_source", TRAFFIC_SOURCE),
        StructField("shard", StringType()),
    ]
)

REGION_MAP = StructType(
    [
        StructField("region", StringType()),
        StructField("city", StringType()),
        StructField("tv_region", StringType()),
        StructField("lat", DoubleType()),
        StructField("lng", DoubleType()),
    ]
)

HOUSEHOLDS = StructType(
    [StructField("tv_region", StringType()), StructField("households", LongType())]
)

STORES = StructType(
    [
        StructField("name", StringType()),
        StructField("lat", DoubleType()),
        StructField("lng", DoubleType()),
    ]
)

FLIGHTS = StructType(
    [
        StructField("flight_id", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("test_regions", ArrayType(StringType())),
        StructField("control_regions", ArrayType(StringType())),
        StructField("baseline_days", IntegerType()),
        StructField("carryover_days", IntegerType()),
    ]
)

FIRST_TOUCH = StructType(
    [
        StructField("src", StringType()),
        StructField("med", StringType()),
        StructField("gclid", StringType()),
    ]
)

GEO_DAILY_COLUMNS = [
    "date", "country", "region", "city", "tv_region", "sessions", "users",
    "new_users", "engaged_sessions", "transactions", "revenue",
]
GEO_CHANNEL_DAILY_COLUMNS = [
    "date", "tv_region", "channel", "sessions", "users", "engaged_sessions",
    "transactions", "revenue",
]
CLASSIFIED_COLUMNS = [
    "dt", "session_id", "user_pseudo_id", "country", "region", "city", "engaged",
    "is_new_user", "transactions", "revenue", "ts", "tv_region", "channel",
]
