"""Unsupervised topic modelling of posts.

On short multilingual posts, a standard topic model clusters by language. Here each post has one
topic, and each word is drawn either from that topic or from the background distribution of the
post's language (after Zhai, Velivelli and Yu, "A cross-collection mixture model for comparative
text mining", 2004). Topics capture only what the background doesn't, so no stop words are needed.

The model is fitted by expectation-maximisation (EM) with hard assignments, scanning every post in
each iteration. It is stored as two tables that are joined to the posts' terms, so there is no limit
on terms or languages. Only each topic's total weight and top words are collected to the driver.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.functions.measures import label_counts, share_of_group, sums_by
from murmurlake.functions.text import string_array, tokens
from murmurlake.operators.lookup import LookupJoiner, join_lookup
from murmurlake.operators.ranking import top_n_per_group
from murmurlake.operators.vocabulary import Vocabulary, read_vocabulary
from murmurlake.schemas import INT, LABELS, STRINGS, record
from murmurlake.session import configured
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import Saved, Sized, save, create_literal_df

NUM_TOPICS = 20
ITERATIONS = 8
TOP_WORDS_PER_TOPIC = 10
# Expected fraction of a post's words that are drawn from its topic.
TOPIC_SHARE = 0.1
# Terms in fewer distinct posts than this are too rare to link posts and count as background.
MIN_POSTS = 3
# Total pseudocount that smooths each language's background toward the global term distribution.
LANGUAGE_PRIOR = 200
# Pseudocount for every term in every topic, so that no term gets stuck at zero probability.
TERM_PRIOR = 2.0**-7

_URL_OR_HANDLE_PATTERN = r"(?i)https?://\S+|@\S+"
_COUNT_COLUMNS = ("post_count", *LABELS)
_TERM_LANGUAGE_KEY = ["term", "language"]
_BYTES_PER_WEIGHT = 8
# The shuffle data compresses so well that AQE would otherwise coalesce it into too few partitions.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k"
}


def build_bags_of_words(posts: DataFrame) -> DataFrame:
    """Group posts into one `bag` ID per language and word set, so duplicates can't form a topic."""
    words = tokens(F.regexp_replace("text", _URL_OR_HANDLE_PATTERN, " "))
    base_language = F.substring_index(F.translate("language", "_", "-"), "-", 1)
    bags = posts.groupBy(
        F.lower(F.coalesce(base_language, F.lit(""))).alias("language"),
        F.sort_array(F.array_distinct(words)).alias("words"),
    ).agg(F.count("*").alias("post_count"), *label_counts())
    return bags.withColumn("bag", F.monotonically_increasing_id())


def select_model_terms(bags: DataFrame) -> DataFrame:
    """Return each bag's non-rare `terms` and inferred language, dropping bags with no such terms.

    Language tags are often missing or wrong, so each term votes for its most frequent tag. The more
    exclusive a term is to that language, the higher the weight of its vote.
    """
    occurrences = bags.select("bag", "language", F.explode("words").alias("term"))
    term_languages = (
        occurrences.groupBy("term", "language")
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("bags"),
            F.max_by("language", F.struct("count", "language")).alias("home"),
            F.expr(_quantize_sql("pow(max(count) / sum(count), 4)")).alias("weight"),
        )
    )
    weighted_terms = join_lookup(
        occurrences, save(term_languages.filter(F.col("bags") >= MIN_POSTS)), ["term"]
    )
    votes = weighted_terms.groupBy("bag", "home").agg(
        F.sum("weight").alias("votes"), F.collect_list("term").alias("terms")
    )
    return votes.groupBy("bag").agg(
        F.max_by("home", F.struct("votes", "home")).alias("language"),
        F.flatten(F.collect_list("terms")).alias("terms"),
    )


def compute_background_rates(bags: DataFrame) -> Saved:
    """Compute the total count (`uses`) of each `term` and its smoothed `rate` per `language`."""
    with (
        save(
            _explode_terms(bags).groupBy(*_TERM_LANGUAGE_KEY).count(),
            uses=F.sum("count"),
        ) as term_counts,
        save(
            term_counts.frame.groupBy("language").agg(F.sum("count").alias("size"))
        ) as language_totals,
    ):
        term_total = F.sum("count").over(Window.partitionBy("term"))
        term_stats = join_lookup(
            term_counts.frame, language_totals, ["language"]
        ).withColumn("uses", term_total)
        prior = f"{LANGUAGE_PRIOR} * uses / {term_counts.measures['uses'] or 1}"
        rate = f"(count + {prior}) / (size + {LANGUAGE_PRIOR}) AS rate"
        return save(term_stats.selectExpr(*_TERM_LANGUAGE_KEY, "uses", rate))


class TopicModel:
    """Mixture model with a background `rate` per `term` and `language`, and per-topic `weights`.

    The rates are fixed. The weights are initialised by randomly scaling the term frequencies in
    `bags`, the output of `select_model_terms`.
    """

    def __init__(self, bags: DataFrame, themes: int, seed: int):
        self.themes = [f"theme_{index}" for index in range(themes)]
        self._bags = bags
        self._words = LookupJoiner(_explode_terms(bags), _TERM_LANGUAGE_KEY)
        self._rates = compute_background_rates(bags)
        initial_counts = (
            f"uses * pmod(xxhash64(term, '{t}', {seed}), 65536) / 65536"
            for t in self.themes
        )
        terms = self._rates.frame.select("term", "uses").distinct()
        self._weights = self._save(
            terms.select("term", _smooth_weights(initial_counts))
        )

    def assign(self) -> DataFrame:
        """Assign each `bag` the `topic` with the largest log-likelihood gain over the background."""
        rates = self._rates
        gains = (
            f"{_quantize_sql(f'log1p({_topic_odds_sql(n)})')} AS {t}"
            for n, t in enumerate(self.themes)
        )
        term_gains = rates.frame.join(self._scaled(), "term").selectExpr(
            *_TERM_LANGUAGE_KEY, *gains
        )
        estimated_bytes = (
            rates.bytes + rates.rows * len(self.themes) * _BYTES_PER_WEIGHT
        )
        scored_terms = self._words.join(Sized(term_gains, rates.rows, estimated_bytes))
        topic_scores = F.expr(
            f"array({', '.join(f'sum({t})' for t in self.themes)}) AS evidence"
        )
        best_topic = "int(array_position(evidence, array_max(evidence)) - 1) AS topic"
        return (
            scored_terms.groupBy("bag").agg(topic_scores).selectExpr("bag", best_topic)
        )

    def improve(self) -> None:
        """Run one EM iteration: assign bags to topics, then update weights from expected counts.

        A term's first occurrence in a topic is excluded, so that a bag's own terms can't lock it
        into its current topic.
        """
        counts = (
            _explode_terms(self._bags.join(self.assign(), "bag"))
            .groupBy(*_TERM_LANGUAGE_KEY, "topic")
            .count()
        )
        counts_with_rates = counts.join(self._rates.frame, _TERM_LANGUAGE_KEY).join(
            self._scaled(), "term"
        )
        expected_count = _quantize_sql(
            f"(count - 1) * (1 - 1 / (1 + {_topic_odds_sql('topic')}))"
        )
        by_term = counts_with_rates.selectExpr(
            "term", "topic", f"{expected_count} AS credit"
        ).groupBy("term")
        topic_counts = (
            f"sum(if(topic = {index}, credit, 0))" for index in range(len(self.themes))
        )
        with self._weights:
            self._weights = self._save(by_term.agg(_smooth_weights(topic_counts)))

    def describe(self, vocabulary: Vocabulary) -> DataFrame:
        """Return each topic's top words outside the vocabulary, and its matching keywords."""
        keyword_tokens = {
            keyword: keyword.lower().split() for keyword in vocabulary.keywords
        }
        vocabulary_words = {word for words in keyword_tokens.values() for word in words}
        weights = self._weights.frame.select(
            "term",
            F.array_contains(string_array(vocabulary_words), F.col("term")).alias(
                "is_listed"
            ),
            F.posexplode("weights").alias("topic", "weight"),
        )
        top_rows = top_n_per_group(
            weights,
            TOP_WORDS_PER_TOPIC,
            [F.desc("weight"), "term"],
            ["topic", "is_listed"],
        )
        top_rows = sorted(top_rows.collect(), key=lambda row: (-row.weight, row.term))
        rows = [{"topic": -1, "top_words": [], "keywords": []}]
        for topic in range(len(self.themes)):
            ranked = [row.term for row in top_rows if row.topic == topic]
            top_terms = set(ranked[:TOP_WORDS_PER_TOPIC])
            rows.append(
                {
                    "topic": topic,
                    "top_words": [
                        word for word in ranked if word not in vocabulary_words
                    ][:TOP_WORDS_PER_TOPIC],
                    "keywords": [
                        word
                        for word in keyword_tokens
                        if top_terms.issuperset(keyword_tokens[word])
                    ],
                }
            )
        schema = record(topic=INT, top_words=STRINGS, keywords=STRINGS)
        return create_literal_df(weights.sparkSession, rows, schema)

    def _save(self, weights: DataFrame) -> Saved:
        totals = ", ".join(
            f"coalesce(sum(weights[{n}]), 1)" for n in range(len(self.themes))
        )
        return save(weights, totals=F.expr(f"array({totals})"))

    def _scaled(self) -> DataFrame:
        """Return per-topic term probabilities, `scaled` by the topic-to-background prior odds."""
        prior_odds = TOPIC_SHARE / (1 - TOPIC_SHARE)
        scales = ", ".join(
            f"{prior_odds / total}D" for total in self._weights.measures["totals"]
        )
        scaled = f"zip_with(array({scales}), weights, (scale, weight) -> scale * weight) AS scaled"
        return self._weights.frame.selectExpr("term", scaled)


def discover_topics(
    posts: DataFrame,
    vocabulary: Vocabulary,
    themes: int = NUM_TOPICS,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Fit a topic model and return the top words, post count and sentiment of each topic.

    Every post is counted once. Topic -1 holds posts that share no word with at least two others.
    """
    with configured(posts.sparkSession, _SMALL_PARTITION_CONF):
        bags = save(build_bags_of_words(posts)).frame
        model = TopicModel(save(select_model_terms(bags)).frame, themes, seed)
        for _ in range(iterations):
            model.improve()
    assignments = bags.join(model.assign(), "bag", "left").fillna(-1, ["topic"])
    return (
        model.describe(vocabulary)
        .join(sums_by(assignments, ["topic"], _COUNT_COLUMNS), "topic")
        .withColumn("share", share_of_group("post_count"))
        .withColumn("net_sentiment", F.expr("(positive - negative) / post_count"))
    )


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of the scored posts, with their top words and sentiment."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return discover_topics(posts, read_vocabulary(spark, data_dir))


def _explode_terms(bags: DataFrame) -> DataFrame:
    return bags.withColumn("term", F.explode("terms")).drop("terms")


def _smooth_weights(count_exprs: Iterable[str]) -> Column:
    """Build a term's `weights` by adding `TERM_PRIOR` to each topic's SQL count expression."""
    return F.expr(
        f"array({', '.join(f'{count} + {TERM_PRIOR}D' for count in count_exprs)}) AS weights"
    )


def _topic_odds_sql(topic: int | str) -> str:
    """Return SQL for the odds that a word comes from its post's topic, not the background."""
    return f"(scaled[{topic}] / rate)"


def _quantize_sql(expr: str) -> str:
    """Return SQL that rounds to the nearest multiple of 2^-16, making sums order-independent."""
    return f"(rint(({expr}) * 65536) / 65536)"
