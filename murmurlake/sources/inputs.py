"""Resolve the standard input tables for named queries.

A query's `data_dir` is a folder of `<table>.parquet` exports, the root of a lake, or the TOML
config file of a lake whose tables are stored in multiple locations.
"""

from pyspark.sql import DataFrame, SparkSession

from murmurlake.schemas import TABLE_SCHEMAS
from murmurlake.settings import VERSIONED_FORMAT, InputSource, Settings
from murmurlake.sources.storage import Folder
from murmurlake.sources.tables import ExternalTable, VersionedTable


def resolve_settings(data_dir: str) -> Settings:
    """Load settings from a TOML file, or return the defaults for a root folder."""
    return (
        Settings.load(data_dir)
        if str(data_dir).endswith(".toml")
        else Settings(data_dir)
    )


def resolve_input(spark: SparkSession, data_dir: str, name: str) -> InputSource:
    """Resolve the path and format of an input table."""
    settings = resolve_settings(data_dir)
    if name in settings.inputs:
        return settings.inputs[name]
    export = InputSource(f"{settings.root}/{name}.parquet")
    managed = InputSource(settings.table_path(name), settings.format_of(name))
    for candidate in (
        export,
        managed,
        InputSource(f"{settings.root}/{name}", VERSIONED_FORMAT),
    ):
        if Folder(spark, candidate.path).exists():
            return candidate
    raise FileNotFoundError(f"Neither {export.path} nor {managed.path} exists")


def open_input(
    spark: SparkSession, source: InputSource, name: str
) -> ExternalTable | VersionedTable:
    """Open an input source as a table, using the standard schema for `name`."""
    folder = Folder(spark, source.path)
    if source.format == VERSIONED_FORMAT:
        return VersionedTable(folder, TABLE_SCHEMAS[name])
    return ExternalTable(folder, TABLE_SCHEMAS[name], source.format)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current contents of a standard table."""
    return open_input(spark, resolve_input(spark, data_dir, name), name).read()
