"""Run streams, batch jobs and reports for a lake configured by a TOML file."""

import argparse
import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from murmurlake.catalog import discover_queries
from murmurlake.lake import Lake
from murmurlake.learning.sentiment import light_model
from murmurlake.operators.marts import MARTS, compute_daily_counts
from murmurlake.plans.backfill import insert_new_posts, rebuild, republish
from murmurlake.plans.compaction import compact
from murmurlake.plans.dashboard import build_panels
from murmurlake.plans.erasure import erase_inactive
from murmurlake.plans.gold import build_gold, show_marts, create_technology_view
from murmurlake.plans.increments import merge_weekly_loads, restate_day
from murmurlake.plans.loads import arrived_in_range
from murmurlake.plans.rescore import rescore
from murmurlake.quality.marts import reconcile_marts
from murmurlake.quality.posts import validate_language_tags, count_rule_violations
from murmurlake.quality.records import validate_topic
from murmurlake.schemas import TABLE_SCHEMAS
from murmurlake.session import create_job_session
from murmurlake.settings import Settings
from murmurlake.sources.versions import VersionLog
from murmurlake.streaming.alerts import start_alerts
from murmurlake.streaming.bronze import start_bronze
from murmurlake.streaming.bursts import start_bursts
from murmurlake.streaming.chain import STAGES
from murmurlake.streaming.gate import QUALITY_GATE_JOBS
from murmurlake.streaming.gold import start_gold, start_incremental_gold
from murmurlake.streaming.hourly import start_hourly_counts, start_set_aside
from murmurlake.streaming.ingest import start_ingest
from murmurlake.streaming.landing import start_landing
from murmurlake.streaming.progress import run_jobs
from murmurlake.streaming.sentiment import start_scoring
from murmurlake.streaming.silver import start_silver
from murmurlake.streaming.trending import start_trending
from murmurlake.streaming.upserts import start_upserts

MAX_DISPLAY_ROWS = 100

# The streams that make up each job.
STREAMS = {
    "landing": [start_landing],
    "ingest": [start_ingest],
    "bronze": [start_bronze],
    "silver": [start_silver],
    "sentiment": [start_scoring],
    "gold": [start_gold],
    "gold_incremental": [start_incremental_gold],
    "gate": QUALITY_GATE_JOBS,
    "hourly": [start_hourly_counts],
    "set_aside": [start_set_aside],
    "trending": [start_trending],
    "alerts": [start_alerts],
    "bursts": [start_bursts],
    "upserts": [start_upserts],
}


def chain(lake: Lake) -> None:
    """Run the five streams from the firehose to Gold."""
    run_jobs(lake, STAGES)


def stream(lake: Lake, jobs: Sequence[str]) -> None:
    """Run the named streams."""
    run_jobs(lake, [start_stream for job in jobs for start_stream in STREAMS[job]])


def gold(lake: Lake) -> None:
    """Overwrite the four marts from the scored table, and show their first rows."""
    build_gold(lake)
    show_marts(lake.gold)


def dashboard(lake: Lake, watch: bool) -> None:
    """Print dashboard panels from the latest marts; with --watch, refresh when they change."""
    displayed_version = None
    while True:
        latest_version = lake.gold.versions.latest()
        if not watch or latest_version != displayed_version:
            panels = build_panels(lake.gold.read()).orderBy("panel", "position")
            panels.show(panels.count(), truncate=False)
            displayed_version = latest_version
        if not watch:
            return
        time.sleep(lake.settings.refresh_seconds)


def backfill(lake: Lake) -> None:
    """Backfill Silver with missing Bronze posts, for example after adding keywords."""
    bronze = lake.source("bronze_events").read()
    insert_new_posts(
        lake.versioned("tech_events"), bronze, lake.vocabulary, lake.settings.dedup_keys
    )


def merge(lake: Lake, monday: date) -> None:
    """Incrementally merge one week of scored posts into the marts."""
    if monday.weekday() != 0:
        raise SystemExit(f"{monday} is not a Monday")
    posts = lake.source("sentiment_events").read()
    merge_weekly_loads(lake, posts.filter(arrived_in_range(monday, days=7)))


def restate(lake: Lake, day: date) -> None:
    """Incrementally merge one ingestion day into the marts, restating the affected dates."""
    posts = lake.source("sentiment_events").read()
    restate_day(
        lake,
        compute_daily_counts(
            posts.filter(arrived_in_range(day, days=1)), lake.vocabulary
        ),
        day,
    )


def compact_table(lake: Lake, table: str) -> None:
    """Compact a table's small files into files of the target size."""
    compact(lake.versioned(table), lake.settings.target_file_bytes)


def train(lake: Lake) -> None:
    """Train the linear scorer on the stored labels and save its weights."""
    lake.table("model_weights").overwrite(
        light_model(lake.source("sentiment_events").read())
    )


def validate(lake: Lake) -> DataFrame:
    """Quarantine stored topic records that fail schema validation, and count records by status."""
    return validate_topic(lake).groupBy("status").count()


def check(lake: Lake) -> None:
    """Check language tags and business rules, and fail if a rule is violated."""
    settings = lake.settings
    tags = validate_language_tags(
        lake.source("tech_events").read(), settings.allowed_languages
    )
    tags.groupBy("status").sum("post_count", "share").show()
    posts = lake.source("sentiment_events").read()
    rule_results = count_rule_violations(
        posts, lake.vocabulary, settings.business_rules
    ).collect()
    for result in rule_results:
        print(
            f"{result.rule}: {result.violations} violations in {result.checked} posts"
        )
    if not all(result.passed for result in rule_results):
        raise SystemExit(1)


def audit(lake: Lake) -> None:
    """Reconcile the latest marts against the scored table, and fail on any mismatch."""
    posts = lake.source("sentiment_events").read()
    mart_results = reconcile_marts(posts, lake.vocabulary, lake.gold.read()).collect()
    for result in mart_results:
        print(
            f"{result.mart}: {result.stored_posts} of {result.expected_posts} posts,"
            f" {result.wrong_rows} wrong rows"
        )
    if any(result.wrong_rows for result in mart_results):
        raise SystemExit(1)


def history(lake: Lake, table: str) -> DataFrame:
    """List the versions of a table, or of 'gold', newest first."""
    versions = (
        lake.versioned(table).versions
        if table in TABLE_SCHEMAS
        else VersionLog(lake.folder(table))
    )
    return versions.history().orderBy("version", ascending=False)


def read(lake: Lake, table: str, version: int | None) -> DataFrame:
    """Read a standard table or a mart at the latest or a given version."""
    return (
        lake.source(table).read(version)
        if table in TABLE_SCHEMAS
        else lake.gold.read(version)[table]
    )


def sql(lake: Lake, statement: str) -> DataFrame:
    """Run SQL against the standard tables, the marts and the technology_events view."""
    tables = {name: lake.source(name).read() for name in TABLE_SCHEMAS}
    for name, df in (tables | lake.gold.read()).items():
        df.createOrReplaceTempView(name)
    create_technology_view(tables["sentiment_events"], lake.vocabulary)
    return lake.spark.sql(statement)


def query(lake: Lake, name: str, data_dir: str) -> DataFrame:
    """Run a report or a dry run by name, without modifying the lake's tables."""
    return discover_queries()[name](lake.spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="murmurlake", description=__doc__)
    config_group = parser.add_mutually_exclusive_group(required=True)
    config_group.add_argument("--config", help="a .toml file of settings")
    config_group.add_argument("--root", help="the lake's folder, with default settings")
    parser.add_argument(
        "--catch-up", action="store_true", help="end streams once they are current"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__.splitlines()[0])
        subparser.set_defaults(action=action)
        return subparser

    add_command("chain", chain)
    add_command("stream", stream).add_argument("jobs", nargs="+", choices=STREAMS)
    add_command("gold", gold)
    add_command("dashboard", dashboard).add_argument("--watch", action="store_true")
    add_command("rebuild", rebuild)
    add_command("backfill", backfill)
    add_command("republish", republish)
    add_command("rescore", rescore)
    add_command("erase", erase_inactive)
    add_command("merge", merge).add_argument("monday", type=date.fromisoformat)
    add_command("restate", restate).add_argument("day", type=date.fromisoformat)
    add_command("compact", compact_table).add_argument("table", choices=TABLE_SCHEMAS)
    add_command("train", train)
    add_command("validate", validate)
    add_command("check", check)
    add_command("audit", audit)
    add_command("history", history).add_argument("table")
    read_parser = add_command("read", read)
    read_parser.add_argument("table", choices=[*TABLE_SCHEMAS, *MARTS])
    read_parser.add_argument("--version", type=int)
    add_command("sql", sql).add_argument("statement")
    add_command("query", query).add_argument("name", choices=sorted(discover_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    config = options.pop("config")
    root = options.pop("root")
    output = options.pop("output")
    settings = Settings.load(config) if config else Settings(root)
    lake = Lake(create_job_session(options.pop("command")), settings)
    if options.pop("catch_up"):
        lake = lake.with_settings(live=False)
    if options["action"] is query:
        options["data_dir"] = config or root

    result = options.pop("action")(lake, **options)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
