"""Measure scorer agreement to find where a cheaper scorer could replace the expensive model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import total
from murmurlake.schemas import LABELS
from murmurlake.scoring.lexicon import build_lexicon_scorer
from murmurlake.scoring.linear import read_linear_scorer
from murmurlake.scoring.workers import Scorer
from murmurlake.sources.inputs import read_table


def compare_scorers(posts: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Compute agreement with the stored labels and Cohen's kappa per language and scorer.

    Kappa is 0 for chance-level agreement, and null if both sides always assign one identical label.
    """
    labelled = posts.filter(F.col("sentiment").isin(*LABELS))
    labelled = labelled.select("language", "text", F.col("sentiment").alias("stored"))
    for name, scorer in scorers.items():
        labelled = scorer(labelled).select(
            *labelled.columns, F.col("sentiment").alias(name)
        )
    label_pairs = labelled.unpivot(
        ["language", "stored"], list(scorers), "scorer", "given"
    )
    confusion_matrix = label_pairs.groupBy(
        "language", "scorer", "stored", "given"
    ).count()

    def share_where(condition: str) -> Column:
        return total(F.when(F.expr(condition), F.col("count"))) / F.sum("count")

    agreement = share_where("given = stored")
    chance = sum(
        share_where(f"given = '{label}'") * share_where(f"stored = '{label}'")
        for label in LABELS
    )
    return confusion_matrix.groupBy("language", "scorer").agg(
        F.sum("count").alias("post_count"),
        agreement.alias("agreement"),
        F.try_divide(agreement - chance, 1 - chance).alias("kappa"),
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear and lexicon scorers with the stored labels in each language."""
    scorers = {
        "linear": read_linear_scorer(spark, data_dir),
        "lexicon": build_lexicon_scorer(
            read_table(spark, data_dir, "sentiment_lexicon")
        ),
    }
    return compare_scorers(read_table(spark, data_dir, "sentiment_events"), scorers)
