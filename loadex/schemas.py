"""Schemas and fixed names shared by the jobs."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

AMOUNT = DecimalType(18, 2)

LOSS_EVENT = StructType([
    StructField("event_id", LongType()),
    StructField("event_desc", StringType()),
    StructField("event_type", StringType()),
    StructField("event_loss_amt", AMOUNT),
])
LOSS_COLUMNS = [f.name for f in LOSS_EVENT.fields]

# Column names a headed feed file declares, upper-cased, in schema order.
FEED_HEADER_NAMES = ["EVENT_ID", "EVENT_DESC", "EVENT_TYPE", "EVENT_LOSS_AMT"]

RUN_LOG = StructType([
    StructField("job_type", StringType()),
    StructField("job_id", StringType()),
    StructField("source_type", StringType()),
    StructField("source_path", StringType()),
    StructField("target_path", StringType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("row_count", LongType()),
    StructField("dataset", StringType()),
    StructField("table_name", StringType()),
])

# Job and source types written to the run log.
INGESTION = "DATA INGESTION"
EXTRACTION = "DATA EXTRACTION"
SOURCE_CSV = "CSV"

# Row counts the legacy jobs logged as constants instead of real counts.
LEGACY_INGEST_COUNT = 45356
LEGACY_EXTRACT_COUNT = 2134

INSERT_TARGET = StructType([
    StructField("row_id", StringType()),
    StructField("boolean_field", BooleanType()),
    StructField("bytes_field", BinaryType()),
    StructField("string_field", StringType()),
])

SINGLE_STRING = StructType([StructField("string_field", StringType())])

# Insert-once targets also keep each stored row's request identity, in buckets of its hash.
INSERT_ONCE_TARGET = StructType(INSERT_TARGET.fields + [
    StructField("request_key", StringType()), StructField("key_bucket", IntegerType())])

# The current loss events by business month; the month is the partition of the stored table.
LOSS_MONTH = StructType(LOSS_EVENT.fields + [StructField("month", DateType())])
