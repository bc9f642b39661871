"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage maps `(spark, docs, sf_dir)` to a DataFrame, where `sf_dir` is the directory containing
the `documents`, `labels` and `benchmark` tables. All stages but the last filter rows and preserve
the input schema. See each operator's documentation for how it handles null and empty text,
duplicate rows and empty tables.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from murmurlake.llm.corpus import read_corpus_table, materialize
from murmurlake.llm.decontamination import decontaminate
from murmurlake.llm.mixing import sample_balanced_corpus
from murmurlake.llm.near_dedup import drop_near_duplicates
from murmurlake.llm.quality import fit_quality_classifier
from murmurlake.llm.token_records import export_tokens
from murmurlake.session import create_job_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in `sf_dir`."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_classifier(*training_tables).keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to balance sources, languages and topics."""
    return sample_balanced_corpus(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return a manifest of each document's location and checksum."""
    return export_tokens(docs, os.environ["TOKENIZER_DIR"], output)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", sample_mixture),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet.

    Token files are written to `output`, or by default to a temporary directory that lasts for the
    lifetime of the application.
    """
    (_, first_stage), *filter_stages, (_, last_stage) = STAGES
    staged = materialize(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in filter_stages:
        with staged:
            staged = materialize(stage(spark, staged.frame, sf_dir))
    with staged:
        return last_stage(spark, staged.frame, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the token files")
    arguments = parser.parse_args()
    manifest = run(create_job_session("corpus"), arguments.tables, arguments.output)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
