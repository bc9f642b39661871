"""Checks on the post tables: missing values, duplicate IDs, language tags and business rules."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import utc_date
from murmurlake.functions.measures import divide_or_zero, share_of_group
from murmurlake.functions.text import is_blank, string_array
from murmurlake.operators.lookup import join_lookup
from murmurlake.operators.marts import with_event_date
from murmurlake.operators.vocabulary import Vocabulary, read_vocabulary
from murmurlake.schemas import EVENT_FIELDS, KAFKA_POSITION_COLUMNS, SCORE_SCHEMA
from murmurlake.settings import ALLOWED_LANGUAGES, BUSINESS_RULES
from murmurlake.sources.inputs import read_table, resolve_settings
from murmurlake.sources.storage import save

_LANGUAGE_TAG_PATTERN = r"\A([a-z]{2,3})(?:-[a-z0-9]++)*+\z"


def count_nulls_and_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and blank strings (empty or only spaces) in each column."""
    dtypes = dict(df.dtypes)
    count_exprs = [
        F.expr(
            f"struct(count_if(`{name}` IS NULL) AS null_count,"
            f" count_if({dtypes[name] == 'string'} AND trim(string(`{name}`)) = '') AS blank_count)"
        )
        for name in columns
    ]
    counts_by_column = F.map_from_arrays(string_array(columns), F.array(*count_exprs))
    totals = df.agg(F.count("*").alias("row_count"), counts_by_column.alias("counts"))
    exploded = totals.select(
        "row_count", F.explode("counts").alias("column_name", "found")
    )
    share = divide_or_zero("found.null_count", "row_count").alias("null_share")
    return exploded.select("column_name", "row_count", "found.*", share)


def find_duplicate_ids(posts: DataFrame) -> DataFrame:
    """Find duplicate event IDs and classify each as a repeated row, redelivery or ID collision.

    A first pass over the IDs alone selects the candidate rows. These are aggregated by Kafka
    record, then by post variant and finally by ID, so the last step stays small even for hot keys.
    Texts are compared by SHA-256 digest to avoid shuffling them.
    """
    # Wrap the ID in a struct to make the join null-safe.
    posts = posts.withColumn("id", F.struct("event_id"))
    duplicate_ids = save(posts.groupBy("id").count().filter("count > 1").select("id"))
    time_aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    variant_key = ["event_id", "author_id", "digest"]
    candidates = posts.withColumns(
        {
            "digest": F.unhex(F.sha2("text", 256)),
            "first_seen": F.col("kafka_timestamp"),
            "last_seen": F.col("kafka_timestamp"),
        }
    )
    candidates = join_lookup(candidates, duplicate_ids, ["id"])
    row_count = F.sum("row_count").alias("row_count")
    records = candidates.groupBy(*variant_key, *KAFKA_POSITION_COLUMNS).agg(
        F.count("*").alias("row_count"), *time_aggs
    )
    variants = records.groupBy(*variant_key).agg(
        row_count, F.count("*").alias("records"), *time_aggs
    )
    id_counts = variants.groupBy("event_id").agg(
        row_count,
        F.sum("records").alias("records"),
        F.count("*").alias("variants"),
        *time_aggs,
    )
    kind_expr = """CASE WHEN variants > 1 THEN 'id_collision' WHEN records > 1 THEN 'redelivery'
        ELSE 'repeated_row' END AS kind"""
    return id_counts.selectExpr(
        "event_id",
        "row_count",
        "records",
        "variants",
        kind_expr,
        "first_seen",
        "last_seen",
    )


def validate_language_tags(
    posts: DataFrame, allowed_languages: Sequence[str] = ALLOWED_LANGUAGES
) -> DataFrame:
    """Classify each raw language tag as missing, malformed, allowed or other."""
    tag_counts = posts.groupBy("language").agg(F.count("*").alias("post_count"))
    base_language = F.nullif(
        F.regexp_extract(F.lower(F.trim("language")), _LANGUAGE_TAG_PATTERN, 1),
        F.lit(""),
    )
    status = (
        F.when(is_blank("language"), "missing")
        .when(base_language.isNull(), "malformed")
        .when(
            F.array_contains(string_array(allowed_languages), base_language), "allowed"
        )
        .otherwise("other")
    )
    return tag_counts.select(
        "language",
        base_language.alias("base_language"),
        status.alias("status"),
        "post_count",
        share_of_group("post_count").alias("share"),
    )


def count_rule_violations(
    posts: DataFrame, vocabulary: Vocabulary, rules: Mapping[str, str] = BUSINESS_RULES
) -> DataFrame:
    """Count the posts that violate each named rule in a single pass."""
    enriched = vocabulary.with_keyword(with_event_date(posts))
    enriched = enriched.withColumn("arrival_date", utc_date("kafka_timestamp"))
    count_exprs = (
        F.expr(f"count_if(({condition}) IS NOT TRUE)") for condition in rules.values()
    )
    counts_by_rule = F.map_from_arrays(string_array(rules), F.array(*count_exprs))
    totals = enriched.agg(F.count("*").alias("checked"), counts_by_rule.alias("counts"))
    return totals.select(
        "checked", F.explode("counts").alias("rule", "violations")
    ).select(
        "rule",
        "checked",
        "violations",
        divide_or_zero("violations", "checked").alias("violation_share"),
        (F.col("violations") == 0).alias("passed"),
    )


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per column in Bronze, Silver and the scored table."""
    columns_by_table = {
        "bronze_events": EVENT_FIELDS,
        "tech_events": EVENT_FIELDS,
        "sentiment_events": (*EVENT_FIELDS, *SCORE_SCHEMA.names),
    }
    reports = (
        count_nulls_and_blanks(read_table(spark, data_dir, table), columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in columns_by_table.items()
    )
    return reduce(DataFrame.union, reports)


def dq_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate Bronze IDs: harmless redeliveries or collisions deduplication would merge."""
    return find_duplicate_ids(read_table(spark, data_dir, "bronze_events"))


def dq_language_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Silver language tags against the `allowed_languages` setting."""
    posts = read_table(spark, data_dir, "tech_events")
    return validate_language_tags(posts, resolve_settings(data_dir).allowed_languages)


def dq_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored posts that violate each rule in the `business_rules` setting."""
    posts = read_table(spark, data_dir, "sentiment_events")
    rules = resolve_settings(data_dir).business_rules
    return count_rule_violations(posts, read_vocabulary(spark, data_dir), rules)
