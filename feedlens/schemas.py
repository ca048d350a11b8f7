"""Declared schemas of the inputs and outputs.

Inputs are read under these schemas and checked on read (``feedlens.sources.logs``);
outputs are written under them, so a table's types never depend on a query's result.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

FEED_ACTIONS = StructType([
    StructField("user_id", LongType()),
    StructField("post_id", LongType()),
    StructField("action", StringType()),
    StructField("time", TimestampType()),
    StructField("gender", IntegerType()),
    StructField("age", IntegerType()),
    StructField("os", StringType()),
    StructField("source", StringType()),
])

# The message log as the source stores it: the receiver column is spelled ``reciever_id``.
MESSAGE_ACTIONS_STORED = StructType([
    StructField("user_id", LongType()),
    StructField("reciever_id", LongType()),
    StructField("time", TimestampType()),
    StructField("gender", IntegerType()),
    StructField("age", IntegerType()),
    StructField("os", StringType()),
    StructField("source", StringType()),
])

MESSAGE_ACTIONS = StructType([
    StructField("user_id", LongType()),
    StructField("receiver_id", LongType()),
    StructField("time", TimestampType()),
    StructField("gender", IntegerType()),
    StructField("age", IntegerType()),
    StructField("os", StringType()),
    StructField("source", StringType()),
])

USER_FIRST_SEEN = StructType([
    StructField("user_id", LongType()),
    StructField("source", StringType()),
    StructField("first_date", DateType()),
])

METRIC_REGISTRY = StructType([
    StructField("metric", StringType()),
    StructField("display_name", StringType()),
    StructField("log", StringType()),
])

SLICE_MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]

SLICES = StructType(
    [StructField("event_date", DateType()), StructField("dimension", StringType()),
     StructField("dimension_value", StringType())]
    + [StructField(m, LongType()) for m in SLICE_MEASURES]
)

# The archived slice table as an older append-only load left it (32-bit measures).
SLICE_ARCHIVE = StructType(
    [StructField("event_date", DateType()), StructField("dimension", StringType()),
     StructField("dimension_value", StringType())]
    + [StructField(m, IntegerType()) for m in SLICE_MEASURES]
)

OUTBOX = StructType([
    StructField("kind", StringType()),
    StructField("period", TimestampType()),
    StructField("metric", StringType()),
    StructField("text", StringType()),
])

BANDS = StructType([
    StructField("metric", StringType()),
    StructField("bucket", TimestampType()),
    StructField("value", DoubleType()),
    StructField("q25", DoubleType()),
    StructField("q75", DoubleType()),
    StructField("lower", DoubleType()),
    StructField("upper", DoubleType()),
    StructField("is_anomaly", BooleanType()),
    StructField("deviation", DoubleType()),
])

SERIES = StructType([
    StructField("metric", StringType()),
    StructField("bucket", TimestampType()),
    StructField("value", DoubleType()),
])
