"""Data quality checks on producer output: feed messages and topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import utc_date
from murmurlake.functions.measures import share_of_group
from murmurlake.functions.text import string_array
from murmurlake.lake import Lake
from murmurlake.operators.columns import compute_once
from murmurlake.operators.firehose import ingest_outcome, parse_messages
from murmurlake.operators.json_objects import (
    is_plain_record,
    shape,
    decode_utf8,
    with_member_types,
)
from murmurlake.schemas import (
    EVENT_FIELDS,
    KAFKA_POSITION_COLUMNS,
    STRING,
    STRINGS,
    TOPIC_RECORD_SCHEMA,
    record,
)
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save
from murmurlake.sources.tables import VersionedTable

# Records with these statuses still yield a complete event and are not quarantined.
_USABLE_STATUSES = ("valid", "extra_field")
_EXPECTED_TYPES = ("string", "null")


def add_validation_status(records: DataFrame) -> DataFrame:
    """Add the first matching validation `status` and the offending `fields` to each record.

    Most records match the ingest job's serialization format, so only the rest are parsed.
    """
    expected_fields = string_array(EVENT_FIELDS)
    actual_fields = F.map_keys("types")
    mistyped_fields = F.map_keys(
        F.map_filter("types", lambda _, json_type: ~json_type.isin(*_EXPECTED_TYPES))
    )
    violations = {
        "missing_field": F.array_except(expected_fields, actual_fields),
        "wrong_type": F.array_intersect(mistyped_fields, expected_fields),
        "extra_field": F.array_except(actual_fields, expected_fields),
    }
    status = F.when(F.col("plain"), "valid")
    status = status.when(F.coalesce(F.length("value"), F.lit(0)) == 0, "no_value")
    status = status.when(F.col("types").isNull(), "not_an_object")
    for name in violations:
        status = status.when(F.size(name) > 0, name)
    fields = F.coalesce(
        *(F.when(F.size(name) > 0, F.col(name)) for name in violations), F.array()
    )
    result_columns = {
        "status": status.otherwise("valid"),
        "fields": F.sort_array(fields),
    }
    text = decode_utf8("value")
    records = compute_once(records, "plain", is_plain_record(text, EVENT_FIELDS))
    typed = with_member_types(records, "types", F.when(~F.col("plain"), text))
    return (
        typed.withColumns(violations)
        .withColumns(result_columns)
        .drop("plain", "types", *violations)
    )


def get_record_quarantine_table(lake: Lake) -> VersionedTable:
    return lake.table(
        "quarantined_records",
        record(TOPIC_RECORD_SCHEMA, status=STRING, fields=STRINGS),
    )


def validate_topic(lake: Lake) -> DataFrame:
    """Validate stored records and overwrite the quarantine with failures and their raw bytes."""
    is_invalid = ~F.col("status").isin(*_USABLE_STATUSES)
    validated = add_validation_status(lake.source("topic_records").read())
    validated = save(
        validated.withColumn("value", F.when(is_invalid, F.col("value")))
    ).frame
    get_record_quarantine_table(lake).overwrite(validated.filter(is_invalid))
    return validated.select(*KAFKA_POSITION_COLUMNS, "status", "fields")


def profile_schema_drift(records: DataFrame) -> DataFrame:
    """Report the frequency and first and last occurrence of each field name and JSON type.

    Records are pre-aggregated by JSON shape, so parsing runs once per shape, not once per record.
    """
    occurrence_aggs = (
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    shapes = records.groupBy(shape(decode_utf8("value")).alias("shape")).agg(
        F.count("*").alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    json_objects = with_member_types(shapes, "types", F.col("shape")).filter(
        "types IS NOT NULL"
    )
    # Append a null sentinel entry to every object; its count is the total number of objects.
    fields = json_objects.selectExpr(
        "*", "inline(array_append(map_entries(types), NULL)) AS (field, json_type)"
    )
    counts = save(
        fields.groupBy("field", "json_type").agg(*occurrence_aggs),
        objects=F.max("records"),
    )
    share = F.col("records") / (counts.measures["objects"] or 1)
    is_expected = F.col("field").isin(*EVENT_FIELDS) & F.col("json_type").isin(
        *_EXPECTED_TYPES
    )
    return counts.frame.select(
        "field",
        "json_type",
        "records",
        share.alias("share"),
        "first_seen",
        "last_seen",
        is_expected.alias("expected"),
    ).filter("field IS NOT NULL")


def count_drop_reasons(messages: DataFrame) -> DataFrame:
    """Count the messages published, and those dropped by each ingestion filter, per day."""
    counts = parse_messages(messages).groupBy(
        utc_date("received_at").alias("arrival_date"), ingest_outcome().alias("outcome")
    )
    counts = counts.agg(F.count("*").alias("messages"))
    return counts.withColumn("share", share_of_group("messages", "arrival_date"))


def dq_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each topic record against the event schema and quarantine the failures."""
    return validate_topic(Lake.scratch(spark, data_dir, ["topic_records"]))


def dq_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types that producers actually send to the topic."""
    return profile_schema_drift(read_table(spark, data_dir, "topic_records"))


def firehose_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firehose messages per day and outcome, using the ingest job's filter rules."""
    return count_drop_reasons(read_table(spark, data_dir, "firehose_messages"))
