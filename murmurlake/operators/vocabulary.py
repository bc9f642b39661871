"""Keywords used to filter posts for Silver and tag them with technologies.

Matching is a case-insensitive substring search, so 'laws' matches the keyword 'aws'.
The keywords are literals in the query plan, so matching needs no join, shuffle or Python worker.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.text import find_all_keywords, find_first_keyword, whole_words
from murmurlake.operators.columns import compute_once
from murmurlake.schemas import KEYWORD_SCHEMA
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import create_literal_df

# A vocabulary is manually maintained configuration, so a larger table is treated as an error.
MAX_KEYWORDS = 100_000

# The standard keywords by category, followed by the technology subset in order of precedence.
STANDARD_KEYWORDS = {
    "ai": (
        "artificial intelligence",
        "chatgpt",
        "openai",
        "copilot",
        "gemini",
        "claude",
        "grok",
        "llm",
        "machine learning",
        "deep learning",
        "generative ai",
        "genai",
    ),
    "data": (
        "data science",
        "data engineering",
        "big data",
        "spark",
        "pyspark",
        "kafka",
        "databricks",
        "delta lake",
    ),
    "cloud": ("cloud", "azure", "aws", "google cloud"),
    "programming": ("python", "java", "javascript", "typescript"),
    "platform": ("microsoft", "nvidia", "github"),
}
STANDARD_TECHNOLOGIES = (
    "chatgpt",
    "openai",
    "copilot",
    "gemini",
    "claude",
    "grok",
    "python",
    "java",
    "spark",
    "pyspark",
    "kafka",
    "databricks",
    "delta lake",
    "azure",
    "aws",
    "google cloud",
    "machine learning",
    "deep learning",
    "generative ai",
    "genai",
)


class Keyword(NamedTuple):
    """A word or phrase. Ranked keywords are also technologies; the lowest rank takes precedence."""

    keyword: str
    category: str
    technology_rank: int | None = None


class Vocabulary:
    """Matches the `text` column of batch or streaming posts against a list of keywords."""

    def __init__(self, entries: Iterable[Keyword]):
        self.entries = sorted(entries, key=lambda entry: entry.keyword)
        self.keywords = [entry.keyword for entry in self.entries]
        self._ranked = [
            entry for entry in self.entries if entry.technology_rank is not None
        ]
        by_precedence = sorted(self._ranked, key=lambda entry: entry.technology_rank)
        self.technologies = [entry.keyword for entry in by_precedence]

    @classmethod
    def standard(cls) -> "Vocabulary":
        ranks = {name: rank for rank, name in enumerate(STANDARD_TECHNOLOGIES, start=1)}
        return cls(
            Keyword(keyword, category, ranks.get(keyword))
            for category, keywords in STANDARD_KEYWORDS.items()
            for keyword in keywords
        )

    @classmethod
    def from_table(cls, keywords: DataFrame) -> "Vocabulary":
        rows = keywords.select(*Keyword._fields).take(MAX_KEYWORDS + 1)
        if len(rows) > MAX_KEYWORDS:
            raise ValueError(f"A vocabulary holds at most {MAX_KEYWORDS} keywords")
        return cls(Keyword(*row) for row in rows)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark, [entry._asdict() for entry in self.entries], KEYWORD_SCHEMA
        )

    def technologies_only(self) -> "Vocabulary":
        return Vocabulary(self._ranked)

    def without(self, other: "Vocabulary") -> "Vocabulary":
        return Vocabulary(set(self.entries) - set(other.entries))

    def admit(self, posts: DataFrame) -> DataFrame:
        """Filter to posts that qualify for Silver: those with non-blank text containing a keyword."""
        tagged_df = self.with_keyword(posts.filter(F.trim("text") != ""))
        return tagged_df.filter(F.col("keyword").isNotNull()).drop("keyword")

    def with_keyword(self, posts: DataFrame) -> DataFrame:
        """Add `keyword`: the post's technology, falling back to any matching keyword, or null."""
        ordered_keywords = list(dict.fromkeys([*self.technologies, *self.keywords]))
        return _with_keyword_matches(
            posts, "keyword", lambda text: find_first_keyword(text, ordered_keywords)
        )

    def with_technology(self, posts: DataFrame) -> DataFrame:
        """Add `technology`: the matching technology with the highest precedence, or null."""
        return _with_keyword_matches(
            posts,
            "technology",
            lambda text: find_first_keyword(text, self.technologies),
        )

    def with_technologies(self, posts: DataFrame) -> DataFrame:
        """Add `technologies`: all matching technologies, in order of precedence."""
        return _with_keyword_matches(
            posts,
            "technologies",
            lambda text: find_all_keywords(text, self.technologies),
        )

    def with_keywords(self, posts: DataFrame) -> DataFrame:
        """Add `keywords`: all matching keywords, including technologies, in ascending order."""
        return _with_keyword_matches(
            posts, "keywords", lambda text: find_all_keywords(text, self.keywords)
        )

    def mentions(self, posts: DataFrame) -> DataFrame:
        """Explode each post into one row per `technology` it mentions."""
        tagged_df = self.with_technologies(posts)
        return tagged_df.withColumn("technology", F.explode("technologies")).drop(
            "technologies"
        )


def with_whole_words(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add `found` (keywords matched as substrings) and `whole_words` (whole-word matches only)."""
    posts = compute_once(posts, "_lowered", F.lower("text"))
    posts = compute_once(posts, "found", find_all_keywords("_lowered", keywords))
    whole_word_matches = whole_words("_lowered", "found", keywords)
    return posts.withColumn("whole_words", whole_word_matches).drop("_lowered")


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load `tech_keywords` from `data_dir`, or the standard vocabulary if the table is missing."""
    try:
        return Vocabulary.from_table(read_table(spark, data_dir, "tech_keywords"))
    except FileNotFoundError:
        return Vocabulary.standard()


def _with_keyword_matches(
    posts: DataFrame, name: str, match: Callable[[str], Column]
) -> DataFrame:
    lowercased_df = compute_once(posts, "_lowered", F.lower("text"))
    return compute_once(lowercased_df, name, match("_lowered")).drop("_lowered")
