"""Schemas shared by every job: the reading, the topic envelope and results."""

from pyspark.sql import types as T

# The ten reading fields, in the positional order of the device log exports.
TEXT_FIELDS = ("timestamp", "id", "type")
NUMERIC_FIELDS = ("latitude", "longitude", "speed_kmh", "acceleration", "distance", "odometer", "pos")
READING_FIELDS = TEXT_FIELDS + NUMERIC_FIELDS

READING = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [T.StructField(name, T.DoubleType()) for name in NUMERIC_FIELDS]
)

# The columns a Kafka source delivers (and the topic archive stores).
TOPIC_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Identity of one record on the topic.
RECORD_KEY = ("partition", "offset")

REGION_STATS = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("mean_speed", T.DoubleType()),
        T.StructField("min_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
        T.StructField("count_speed", T.LongType()),
    ]
)

VEHICLE_STATS = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("min_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
        T.StructField("mean_speed", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)

TOP_LOCATIONS = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("freq", T.LongType()),
    ]
)

VEHICLE_TOP_TEXT = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("latitude_longitude_count", T.StringType()),
    ]
)
