"""Measure the error in the technology mart caused by ignoring edits and deletions at ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.lake import read_scorer
from murmurlake.operators.firehose import POST_KEY, extract_post_changes
from murmurlake.operators.vocabulary import Vocabulary, read_vocabulary
from murmurlake.scoring.workers import Scorer
from murmurlake.sources.inputs import read_table


def compute_edit_impact(
    messages: DataFrame, vocabulary: Vocabulary, scorer: Scorer
) -> DataFrame:
    """Count created, deleted, reclassified and current posts per technology and sentiment.

    Only posts with a create event are counted. Changes are scored first to avoid shuffling text.
    """
    changes = vocabulary.with_technology(extract_post_changes(messages))
    text_to_score = F.when(F.col("technology").isNotNull(), F.col("text"))
    changes = scorer(changes.withColumn("text", text_to_score))
    group_key = F.struct("technology", "sentiment").alias("cell")
    change = F.struct("time_us", "message_id", "operation", group_key)
    posts = changes.groupBy(*POST_KEY).agg(
        F.min(F.when(F.col("operation") == "create", change)).alias("created"),
        F.max(change).alias("latest"),
    )
    status = F.expr("""CASE WHEN latest.operation = 'delete' THEN 'deleted'
        WHEN latest.cell = created.cell THEN 'kept' ELSE 'edited_away' END""")
    # If an edit changed a post's technology or sentiment, also emit a row for its new group.
    edited_in_expr = "if(fate = 'edited_away', 'edited_in', NULL)"
    return (
        posts.filter("created IS NOT NULL")
        .withColumn("fate", status)
        .selectExpr(
            f"stack(2, fate, created.cell, {edited_in_expr}, latest.cell) AS (fate, cell)"
        )
        .filter("fate IS NOT NULL AND cell.technology IS NOT NULL")
        .groupBy("cell.technology", "cell.sentiment")
        .agg(
            F.expr("count_if(fate != 'edited_in') AS created_posts"),
            F.expr("count_if(fate = 'deleted') AS deleted"),
            F.expr("count_if(fate = 'edited_away') AS edited_away"),
            F.expr("count_if(fate = 'edited_in') AS edited_in"),
            F.expr("count_if(fate IN ('kept', 'edited_in')) AS current_posts"),
        )
    )


def post_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report firehose post counts per technology before and after applying edits and deletions."""
    messages = read_table(spark, data_dir, "firehose_messages")
    return compute_edit_impact(
        messages, read_vocabulary(spark, data_dir), read_scorer(spark, data_dir)
    )
