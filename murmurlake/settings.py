"""Configuration for a data lake and its jobs."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from murmurlake.schemas import TABLE_SCHEMAS

# A public, multilingual three-class sentiment model for short social posts.
DEFAULT_MODEL = "cardiffnlp/twitter-xlm-roberta-base-sentiment"

# The languages that the pretrained model was fine-tuned on.
ALLOWED_LANGUAGES = ("ar", "de", "en", "es", "fr", "hi", "it", "pt")

# SQL predicates that every scored post should satisfy. Besides the table's columns, a rule may use
# `keyword` (a keyword matched in the text), `event_date` and `arrival_date`. A null result counts
# as a violation.
BUSINESS_RULES = {
    "id_present": "event_id <> ''",
    "author_present": "author_id <> ''",
    "tech_text": "keyword IS NOT NULL",
    "date_valid": "event_date IS NOT NULL",
    "date_not_future": "event_date IS NULL OR datediff(event_date, arrival_date) <= 1",
    "label_known": "sentiment IN ('positive', 'neutral', 'negative')",
    "score_in_range": "sentiment_score BETWEEN 0 AND 1",
}

# Name of the lake's built-in versioned table format.
VERSIONED_FORMAT = "versioned"

# Paths of the pipeline tables relative to the root, used when they are stored in a Spark format.
LAYER_PATHS = {
    "topic_records": "topic/records",
    "bronze_events": "bronze/social_events",
    "tech_events": "silver/tech_events",
    "sentiment_events": "silver/sentiment_events",
}
# Relative paths of all append-only tables that are written by a single stream.
OPEN_TABLE_PATHS = {
    **LAYER_PATHS,
    "accepted_events": "gate/accepted_events",
    "quarantined_events": "gate/quarantined_events",
    "untimely_posts": "monitors/untimely_posts",
}

_SETTING_CHOICES = {
    "scorer": ("linear", "lexicon", "transformer"),
    "term_lookup": ("ship", "join"),
}


@dataclass(frozen=True)
class InputSource:
    """An externally written table, in any format that Spark can read."""

    path: str
    format: str = "parquet"


@dataclass(frozen=True)
class Settings:
    """Lake and job settings. Only `root`, the base path for tables and checkpoints, is required."""

    root: str
    # Storage format of the pipeline tables and marts. Spark formats such as "parquet", "orc" or
    # "delta" use Spark's native sink, and any reader can load them by path. "versioned" commits
    # each write as a numbered version, which time travel, rebuilds, backfills and compaction need.
    table_format: str = "parquet"
    # Path overrides for individual tables and checkpoints, keyed by table or job name.
    tables: Mapping[str, str] = field(default_factory=dict)
    checkpoints: Mapping[str, str] = field(default_factory=dict)
    inputs: Mapping[str, InputSource] = field(default_factory=dict)

    # If no brokers are configured, the `topic_records` table is used instead of a Kafka topic.
    topic: str = "social-events"
    bootstrap_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    starting_offsets: str = "latest"

    # If true, streams run until stopped; otherwise they exit after processing the available data.
    live: bool = True
    # Trigger intervals for the Gold streams and for all other streams (0: as fast as possible).
    refresh_seconds: float = 10
    trigger_seconds: float = 0
    # Maximum size of the input files read per micro-batch; 0 means no limit.
    max_bytes_per_batch: int = 128 * 2**30
    # Fixed for the life of a checkpoint. Defaults to the session's shuffle partitions.
    state_partitions: int | None = None

    dedup_keys: Sequence[str] = ("event_id",)
    # How long Silver retains an ID for deduplication; indefinitely if unset.
    dedup_horizon_seconds: int | None = None

    scorer: str = "linear"
    transformer_model: str = DEFAULT_MODEL
    max_scorers: int | None = None
    # Texts per inference call. Defaults to 16 for the transformer and one Arrow batch otherwise.
    batch_size: int | None = None
    # Whether to score the full text instead of truncating it to 512 tokens. By default, only the
    # transformer truncates.
    whole_texts: bool | None = None
    # How the linear and lexicon scorers look up terms: shipped to every task, or through a join.
    term_lookup: str = "ship"

    alert_min_posts: int = 5
    alert_negative_percent: float = 60
    burst_gap_seconds: int = 600
    burst_min_posts: int = 3
    # Allowed lateness for an out-of-order post to still be included in its session.
    disorder_seconds: int = 3600

    allowed_languages: Sequence[str] = ALLOWED_LANGUAGES
    business_rules: Mapping[str, str] = field(default_factory=BUSINESS_RULES.copy)

    target_file_bytes: int = 256 * 2**20

    def __post_init__(self) -> None:
        for name, choices in _SETTING_CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(f"{name} must be one of {', '.join(choices)}")
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        if unknown_inputs := self.inputs.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(f"Unknown inputs: {', '.join(sorted(unknown_inputs))}")

    @property
    def has_open_tables(self) -> bool:
        return self.table_format != VERSIONED_FORMAT

    def format_of(self, name: str) -> str:
        return self.table_format if name in OPEN_TABLE_PATHS else VERSIONED_FORMAT

    def table_path(self, name: str) -> str:
        subpath = (
            name if self.format_of(name) == VERSIONED_FORMAT else OPEN_TABLE_PATHS[name]
        )
        return self.tables.get(name, f"{self.root}/{subpath}")

    def checkpoint_path(self, job_name: str) -> str:
        return self.checkpoints.get(job_name, f"{self.root}/checkpoints/{job_name}")

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match the fields of this class."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        unknown_keys = config.keys() - {setting.name for setting in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"Unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        inputs = {
            name: InputSource(**entry)
            for name, entry in config.pop("inputs", {}).items()
        }
        return cls(**config, inputs=inputs)
