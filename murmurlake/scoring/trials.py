"""Score all Silver posts under different model settings to compare cost and predictions."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import label_counts, total
from murmurlake.functions.text import tokens
from murmurlake.lake import read_scorer
from murmurlake.scoring.transformer import BATCH_SIZE
from murmurlake.scoring.workers import MAX_TOKENS, ModelScorer
from murmurlake.sources.inputs import read_table, resolve_settings
from murmurlake.sources.storage import save

TRIAL_BATCH_SIZES = (16, 64)


def transformer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every Silver post with the pretrained model's defaults: batches of 16, truncated.

    Only the `scorer` setting selects the model, which is recorded in the `model` column. Setting
    `scorer = "transformer"` runs the pretrained model and fails if the workers lack it. A plain
    directory of tables uses the default settings, which score with its `model_weights` instead.
    """
    settings = resolve_settings(data_dir)
    scorer = read_scorer(spark, data_dir, batch_size=BATCH_SIZE, whole_texts=False)
    is_pretrained = settings.scorer == "transformer"
    model_name = (
        settings.transformer_model if is_pretrained else f"{settings.scorer} stand-in"
    )
    return scorer(read_table(spark, data_dir, "tech_events")).withColumn(
        "model", F.lit(model_name)
    )


def scorer_settings_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labels and inference cost for two batch sizes, with and without truncation.

    `changed_labels` uses full-text scoring as its baseline. `cut_posts` treats runs of letters as
    tokens; a pretrained model's subword tokens are shorter, so it truncates more posts.
    """
    posts = read_table(spark, data_dir, "tech_events").select("text")
    scored = read_scorer(spark, data_dir, whole_texts=True)(posts)
    is_long = F.when(F.length("text") > MAX_TOKENS, F.size(tokens("text")) > MAX_TOKENS)
    baseline = save(
        scored.select(
            "text", F.col("sentiment").alias("usual"), is_long.alias("is_long")
        )
    )

    def run_trial(batch_size: int, truncation: bool) -> DataFrame:
        scorer = read_scorer(
            spark, data_dir, batch_size=batch_size, whole_texts=not truncation
        )
        if not isinstance(scorer, ModelScorer):
            raise ValueError(
                "The configured scorer runs inside Spark, and calls no model"
            )
        return scorer.measured(baseline.frame).agg(
            F.lit(batch_size).alias("batch_size"),
            F.lit(truncation).alias("truncation"),
            F.count("*").alias("post_count"),
            *label_counts(),
            F.avg("sentiment_score").alias("mean_score"),
            F.count_if(F.col("is_long") & truncation).alias("cut_posts"),
            F.count_if(F.col("sentiment") != F.col("usual")).alias("changed_labels"),
            F.count_if(F.col("call_texts") > 0).alias("model_calls"),
            F.coalesce(F.max("call_texts"), F.lit(0)).alias("largest_batch"),
            total("call_ms").cast("long").alias("inference_ms"),
        )

    trials = (
        run_trial(*params) for params in product(TRIAL_BATCH_SIZES, (True, False))
    )
    return reduce(DataFrame.union, trials)
