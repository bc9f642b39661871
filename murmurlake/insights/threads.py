"""Resolve replies to the root post of their thread."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import label_counts, polarity
from murmurlake.lake import read_scorer
from murmurlake.operators.firehose import POST_TYPE, ingest_outcome, parse_messages
from murmurlake.operators.lookup import join_lookup
from murmurlake.operators.vocabulary import Vocabulary, read_vocabulary
from murmurlake.scoring.workers import Scorer
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import Saved, Sized, save

# A pointer links a post to its ancestor `depth` levels up; `settled` means that is a known root.
_POINTER_COLUMNS = ("uri", "ancestor", "depth", "technology", "settled")


def extract_posts_with_parents(
    messages: DataFrame, vocabulary: Vocabulary, scorer: Scorer | None = None
) -> DataFrame:
    """Return created posts, deduplicated by `uri`, with their `parent` and `technology`.

    If a scorer is given, also add `sentiment` for posts that reference a parent.
    """
    created = parse_messages(messages).filter(
        ingest_outcome().isin("published", "no_text")
    )
    posts = created.selectExpr(
        "message_id",
        f"concat('at://', message.did, '/{POST_TYPE}/', message.commit.rkey) AS uri",
        "message.commit.record.reply.parent.uri AS parent",
        "message.commit.record.text",
    )
    posts = vocabulary.with_technology(posts.filter("uri IS NOT NULL"))
    value_columns = ["message_id", "parent", "technology"]
    if scorer:
        posts = scorer(
            posts.withColumn("text", F.when(F.col("parent").isNotNull(), F.col("text")))
        )
        value_columns.append("sentiment")
    deduplicated = posts.groupBy("uri").agg(
        F.min(F.struct(*value_columns)).alias("first")
    )
    return deduplicated.select("uri", "first.*").drop("message_id")


def find_thread_roots(posts: Sized) -> DataFrame:
    """Return each post's thread root, its depth in the thread, and the root's technology.

    A post whose parent is unknown is a root. Posts in or below a cycle have no root and are dropped.

    Uses pointer jumping: each iteration replaces a reply's ancestor pointer with that ancestor's
    pointer, doubling the distance covered. A thread of depth n takes log2(n) iterations, each
    reading only the replies that were still active in the previous one. Every rooted chain resolves
    some posts in each iteration, so once an iteration resolves none, only cycles remain.
    """
    parents = posts.select("uri AS parent", "true AS found")
    initial_pointers = join_lookup(
        posts.frame, parents, ["parent"], how="left"
    ).selectExpr(
        "uri",
        "if(found, parent, uri) AS ancestor",
        "if(found, 1, 0) AS depth",
        "if(found, NULL, technology) AS technology",
        "found IS NULL AS settled",
    )
    steps = [_checkpoint_pointers(initial_pointers)]
    pointers: Sized = steps[0]
    while 0 < steps[-1].measures["settled"] < steps[-1].rows:
        steps.append(
            _checkpoint_pointers(
                _jump_pointers(steps[-1].frame.filter("NOT settled"), pointers)
            )
        )
        pointers = _get_candidate_ancestors(steps[-1])
    resolved_dfs = (
        step.frame.filter("settled").selectExpr(
            "uri", "ancestor AS root_uri", "depth", "technology AS thread_technology"
        )
        for step in steps
    )
    return reduce(DataFrame.union, resolved_dfs)


def aggregate_reply_sentiment(
    messages: DataFrame, vocabulary: Vocabulary, scorer: Scorer
) -> DataFrame:
    """Aggregate reply counts and sentiment by the technology of the thread root.

    `untagged_replies` mention no technology themselves, so the marts don't attribute them to any.
    """
    posts = save(extract_posts_with_parents(messages, vocabulary, scorer))
    attributed = find_thread_roots(posts).filter(
        "depth > 0 AND thread_technology IS NOT NULL"
    )
    replies = attributed.join(posts.frame.filter("parent IS NOT NULL"), "uri")
    metrics = replies.groupBy("thread_technology").agg(
        F.count_distinct("root_uri").alias("threads"),
        F.count("*").alias("replies"),
        F.count_if(F.col("technology").isNull()).alias("untagged_replies"),
        *label_counts(),
        F.avg(polarity()).alias("net_sentiment"),
    )
    return metrics.withColumnRenamed("thread_technology", "technology")


def reply_thread_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return firehose posts with their thread root and the root's technology."""
    messages = read_table(spark, data_dir, "firehose_messages")
    with save(
        extract_posts_with_parents(messages, read_vocabulary(spark, data_dir))
    ) as posts:
        return find_thread_roots(posts)


def reply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment of firehose replies, aggregated by their thread's technology."""
    messages = read_table(spark, data_dir, "firehose_messages")
    return aggregate_reply_sentiment(
        messages, read_vocabulary(spark, data_dir), read_scorer(spark, data_dir)
    )


def _checkpoint_pointers(pointers: DataFrame) -> Saved:
    return save(pointers, settled=F.count_if("settled"))


def _jump_pointers(unresolved: DataFrame, pointers: Sized) -> DataFrame:
    """Replace each reply's pointer with its ancestor's, keeping a resolved ancestor as `above`."""
    ancestors = pointers.select(
        "uri AS ancestor", f"struct({', '.join(_POINTER_COLUMNS)}) AS above"
    )
    return join_lookup(
        unresolved.select("uri", "ancestor", "depth"), ancestors, ["ancestor"]
    ).selectExpr(
        "uri",
        "above.ancestor",
        "depth + above.depth AS depth",
        "above.technology",
        "above.settled",
        "if(above.settled, above, NULL) AS above",
    )


def _get_candidate_ancestors(step: Saved) -> Sized:
    """Return the possible pointer targets after a step: its posts and their resolved ancestors."""
    ancestors = step.frame.filter("settled").select("above.*").distinct()
    estimated_rows = step.rows + step.measures["settled"]
    return Sized(
        step.frame.select(*_POINTER_COLUMNS).union(ancestors),
        estimated_rows,
        step.bytes,
    )
