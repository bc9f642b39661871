"""Expand the sentiment lexicon by propagating known polarities to co-occurring terms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.functions.text import tokens
from murmurlake.operators.lookup import LookupJoiner
from murmurlake.scoring.lexicon import get_term_polarities
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save

ITERATIONS = 5
NEUTRAL_POLARITY = 0.5


def propagate_polarity(
    posts: DataFrame, lexicon: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each term's `positivity`, from 0 to 1, by label propagation.

    Seeds are lexicon terms with a single polarity, and their scores are fixed. Each iteration scores
    every post as the mean of its terms, then every non-seed term as the mean of its posts.

    Posts with the same term set form one weighted node. Node-term edges are cached partitioned by
    node, so as long as the terms can be broadcast, an iteration shuffles only per-term sums.
    """
    term_sets = posts.groupBy(
        F.sort_array(F.array_distinct(tokens("text"))).alias("terms")
    ).count()
    nodes = save(term_sets.withColumn("node", F.monotonically_increasing_id())).frame
    edges = nodes.repartition("node").sortWithinPartitions("node")
    edges = edges.select("node", "count", F.explode("terms").alias("term")).persist()

    seeds = get_term_polarities(lexicon).filter("positive_hits != negative_hits")
    seeds = seeds.selectExpr(
        "term", "true AS is_seed", "double(positive_hits) AS positivity"
    )
    terms = save(seeds)
    positivity = F.coalesce("positivity", F.lit(NEUTRAL_POLARITY))
    term_joiner = LookupJoiner(edges, ["term"])
    try:
        for _ in range(iterations):
            term_scores = terms.select("term", "is_seed", "positivity")
            scored_edges = term_joiner.join(term_scores, how="left")
            scored_edges = scored_edges.withColumn(
                "of_post", F.avg(positivity).over(Window.partitionBy("node"))
            )
            updated_scores = scored_edges.groupBy("term").agg(
                F.sum("count").alias("post_count"),
                F.expr("any(is_seed IS TRUE) AS is_seed"),
                F.coalesce(
                    F.expr("max(positivity) FILTER (WHERE is_seed)"),
                    F.expr("sum(of_post * count) / sum(count)"),
                ).alias("positivity"),
            )
            terms = save(updated_scores)
    finally:
        edges.unpersist()
    return terms.frame


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positivity of every term in Silver, propagated from the curated lexicon."""
    posts = read_table(spark, data_dir, "tech_events")
    return propagate_polarity(posts, read_table(spark, data_dir, "sentiment_lexicon"))
