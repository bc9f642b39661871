"""Access to the tables, topic, checkpoints and scorer defined by a lake's configuration."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from murmurlake.functions.dates import utc_date
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.schemas import TABLE_SCHEMAS
from murmurlake.scoring.lexicon import build_lexicon_scorer
from murmurlake.scoring.linear import build_linear_scorer
from murmurlake.scoring.transformer import BATCH_SIZE, build_transformer_scorer
from murmurlake.scoring.workers import Scorer
from murmurlake.settings import VERSIONED_FORMAT, InputSource, Settings
from murmurlake.sources.gold import GoldStore
from murmurlake.sources.inputs import resolve_input, open_input, resolve_settings
from murmurlake.sources.storage import Folder, create_scratch_folder
from murmurlake.sources.tables import (
    ExternalTable,
    LakeTable,
    OpenTable,
    VersionedTable,
)
from murmurlake.sources.topics import FolderTopic, KafkaTopic

# Small tables that configure the jobs. Only those used by the configured scorer are required.
_SETUP_TABLES = ("tech_keywords", "model_weights", "sentiment_lexicon")


class Lake:
    """Context passed to every job that resolves configured names to sources and sinks."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, inputs: Sequence[str] = (), **overrides
    ) -> "Lake":
        """Create an empty lake in shared scratch space that reads `inputs` from `data_dir`.

        It inherits the vocabulary, scorer and job settings of `data_dir`, so any job can run over
        stored data without writing to the source location or publishing to a broker.
        """
        isolation_settings = {
            "root": create_scratch_folder(spark).path,
            "inputs": _resolve_inputs(spark, data_dir, inputs),
            "tables": {},
            "checkpoints": {},
            "bootstrap_servers": None,
            "live": False,
            "trigger_seconds": 0,
            "starting_offsets": "earliest",
        }
        return cls(
            spark, replace(resolve_settings(data_dir), **isolation_settings | overrides)
        )

    @classmethod
    def versioned_scratch(
        cls, spark: SparkSession, data_dir: str, inputs: Sequence[str] = ()
    ) -> "Lake":
        """Create a `scratch` lake for batch jobs that require versioned tables."""
        return cls.scratch(spark, data_dir, inputs, table_format=VERSIONED_FORMAT)

    def with_settings(self, **changes) -> "Lake":
        return Lake(self.spark, replace(self.settings, **changes))

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.settings.table_path(name))

    def checkpoint(self, job: str) -> Folder:
        return Folder(self.spark, self.settings.checkpoint_path(job))

    def table(self, name: str, schema: StructType | None = None) -> LakeTable:
        """Return a table managed by the lake. Only non-standard tables require a schema."""
        if self.settings.format_of(name) == VERSIONED_FORMAT:
            return self.versioned(name, schema)
        if (Folder(self.spark, self.settings.root) / name / "version=0").exists():
            raise ValueError(
                f'This lake has versions of {name}; set table_format = "{VERSIONED_FORMAT}"'
            )
        return OpenTable(
            self.folder(name), schema or TABLE_SCHEMAS[name], self.settings.table_format
        )

    def versioned(self, name: str, schema: StructType | None = None) -> VersionedTable:
        """Return a versioned table, for time travel or writes concurrent with its stream."""
        if self.settings.format_of(name) != VERSIONED_FORMAT:
            raise ValueError(
                f'This job needs versions of {name}: table_format = "{VERSIONED_FORMAT}"'
            )
        partition_by = (
            {"arrival_date": utc_date("kafka_timestamp")}
            if name == "bronze_events"
            else None
        )
        return VersionedTable(
            self.folder(name), schema or TABLE_SCHEMAS[name], partition_by
        )

    def source(self, name: str) -> VersionedTable | ExternalTable:
        """Return the configured input for a standard table, falling back to the lake's table."""
        input_source = self.settings.inputs.get(name)
        return (
            open_input(self.spark, input_source, name)
            if input_source
            else self.table(name)
        )

    def stream(self, name: str, job: str) -> DataFrame:
        """Read a standard table as a stream for the given job."""
        return self.source(name).read_stream(
            self.checkpoint(job), self.file_stream_options
        )

    @property
    def file_stream_options(self) -> dict[str, str]:
        max_bytes = self.settings.max_bytes_per_batch
        return {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}

    @cached_property
    def topic(self) -> KafkaTopic | FolderTopic:
        name = self.settings.topic
        brokers = self.settings.bootstrap_servers
        if brokers:
            return KafkaTopic(self.spark, name, brokers, self.settings.kafka_options)
        return FolderTopic(self.source("topic_records"), name, self.file_stream_options)

    @cached_property
    def gold(self) -> GoldStore:
        open_format = (
            self.settings.table_format if self.settings.has_open_tables else None
        )
        return GoldStore(self.folder("gold"), open_format=open_format)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary from `tech_keywords`, or the standard one if that table is missing."""
        if not self._has("tech_keywords"):
            return Vocabulary.standard()
        return Vocabulary.from_table(self.source("tech_keywords").read())

    @cached_property
    def scorer(self) -> Scorer:
        settings = self.settings
        if settings.scorer == "transformer":
            batch_size = settings.batch_size or BATCH_SIZE
            whole_texts = bool(settings.whole_texts)
            model = settings.transformer_model
            return build_transformer_scorer(self.spark, model, batch_size, whole_texts)
        name = "model_weights" if settings.scorer == "linear" else "sentiment_lexicon"
        if not self._has(name):
            raise FileNotFoundError(
                f"The {settings.scorer} scorer needs the table {name}"
            )
        terms = self.source(name).read()
        whole_texts = settings.whole_texts is not False
        if settings.scorer == "linear":
            return build_linear_scorer(
                terms, settings.term_lookup, whole_texts, settings.batch_size
            )
        return build_lexicon_scorer(terms, settings.term_lookup, whole_texts)

    def _has(self, name: str) -> bool:
        return (
            name in self.settings.inputs
            or self.table(name).versions.latest() is not None
        )


def read_scorer(spark: SparkSession, data_dir: str, **overrides) -> Scorer:
    """Load the scorer configured in `data_dir` (by default, linear using its `model_weights`)."""
    lake = Lake(spark, resolve_settings(data_dir))
    return lake.with_settings(
        inputs=_resolve_inputs(spark, data_dir), **overrides
    ).scorer


def _resolve_inputs(
    spark: SparkSession, data_dir: str, required: Sequence[str] = ()
) -> dict[str, InputSource]:
    sources = {name: resolve_input(spark, data_dir, name) for name in required}
    for name in _SETUP_TABLES:
        with suppress(FileNotFoundError):
            sources[name] = resolve_input(spark, data_dir, name)
    return sources
