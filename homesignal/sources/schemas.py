"""Declared schemas of the input tables.

Readers never infer types: the schemas below are the contract with the
loggers and registries that deliver the data.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Gas channels in feature-vector order (channel_catalog position 1 to 9).
GAS_CHANNELS = ["r1", "r2", "r3", "r4", "r5", "r6", "r7", "temp_c", "humidity_pct"]

# Rooms fitted with motion sensors, in the order used by every presence report.
ROOMS = ["living_room", "bedroom", "bathroom", "kitchen", "hallway"]

GAS_READINGS = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("unit_id", LongType()),
        StructField("ts", TimestampType()),
        *[StructField(c, DoubleType()) for c in GAS_CHANNELS],
        StructField("received_at", TimestampType()),
        StructField("board_status", StringType()),
    ]
)

# Readings as exported per home; the key comes from the folder of the export.
HOME_EXPORT = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("ts", TimestampType()),
        *[StructField(c, DoubleType()) for c in GAS_CHANNELS],
    ]
)
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

PRESENCE_READINGS = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("ts", TimestampType()),
        *[StructField(r, IntegerType()) for r in ROOMS],
        StructField("battery_pct", DoubleType()),
    ]
)

UNITS = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("site_id", LongType()),
        StructField("unit_code", StringType()),
        StructField("timezone", StringType()),
        StructField("installed_on", DateType()),
        StructField("occupants", IntegerType()),
        StructField("zones", ArrayType(StringType())),
        StructField("notes", StringType()),
    ]
)

UNIT_ABSENCES = StructType(
    [
        StructField("absence_id", LongType()),
        StructField("unit_id", LongType()),
        StructField("starts_at", TimestampType()),
        StructField("ends_at", TimestampType()),
        StructField("reason", StringType()),
        StructField("reported_at", TimestampType()),
    ]
)

SITES = StructType(
    [
        StructField("site_id", LongType()),
        StructField("site_name", StringType()),
        StructField("country", StringType()),
        StructField("kind", StringType()),
        StructField("opened_on", DateType()),
    ]
)

CHANNEL_CATALOG = StructType(
    [
        StructField("channel", StringType()),
        StructField("position", IntegerType()),
        StructField("kind", StringType()),
        StructField("measure_unit", StringType()),
        StructField("valid_min", DoubleType()),
        StructField("valid_max", DoubleType()),
        StructField("sensor_model", StringType()),
    ]
)

TABLES = {
    "gas_readings": GAS_READINGS,
    "presence_readings": PRESENCE_READINGS,
    "units": UNITS,
    "unit_absences": UNIT_ABSENCES,
    "sites": SITES,
    "channel_catalog": CHANNEL_CATALOG,
}

