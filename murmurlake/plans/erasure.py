"""Erasure of posts from accounts that the firehose reports as inactive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from murmurlake.functions.dates import utc_date
from murmurlake.lake import Lake
from murmurlake.operators.json_objects import with_member_types, with_parsed_json
from murmurlake.operators.lookup import join_lookup
from murmurlake.plans.gold import build_gold
from murmurlake.schemas import LAYER_TABLES, LONG, STRING, record
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import Saved, save
from murmurlake.sources.tables import VersionedTable

_ACCOUNT_EVENT_SCHEMA = record(
    kind=STRING, did=STRING, time_us=LONG, account=record(active=BooleanType())
)


def find_inactive_accounts(messages: DataFrame) -> DataFrame:
    """Return each `author_id` whose latest account event, by firehose time, is a deactivation."""
    parsed_df = with_parsed_json(
        messages, "notice", F.col("payload"), _ACCOUNT_EVENT_SCHEMA
    ).filter(
        "notice.kind = 'account' AND notice.time_us IS NOT NULL"
        " AND notice.account.active IS NOT NULL"
    )
    account_events = with_member_types(parsed_df, "types", F.col("payload")).filter(
        "types.did = 'string'"
    )
    is_active = F.max_by(
        "notice.account.active", F.struct("notice.time_us", "message_id")
    )
    events_by_account = account_events.groupBy(F.col("notice.did").alias("author_id"))
    return (
        events_by_account.agg(is_active.alias("active"))
        .filter("NOT active")
        .drop("active")
    )


def erase_inactive(lake: Lake) -> DataFrame:
    """Erase inactive accounts from all three layers, rebuild the marts, and return a daily report.

    Earlier versions of the layers become unreadable, but their files are not removed. To
    physically delete the data, remove the `version=N` directories that precede the erasure. Let
    the streams catch up and stop them before running this.
    """
    tables = {name: lake.versioned(name) for name in LAYER_TABLES}
    inactive_accounts = find_inactive_accounts(lake.source("firehose_messages").read())
    with save(
        inactive_accounts.withColumn("erased", F.col("author_id"))
    ) as inactive_lookup:
        reports = [
            _erase_accounts(table, inactive_lookup).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name, table in tables.items()
        ]
    build_gold(lake)
    return reduce(DataFrame.union, reports)


def inactive_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase inactive accounts from a copy of the layers, and count the erased and retained rows."""
    lake = Lake.versioned_scratch(spark, data_dir, ["firehose_messages"])
    for name in LAYER_TABLES:
        lake.table(name).append(read_table(spark, data_dir, name))
    return erase_inactive(lake)


def _erase_accounts(table: VersionedTable, inactive_lookup: Saved) -> DataFrame:
    arrival_date = utc_date("kafka_timestamp").alias("arrival_date")
    flagged_df = join_lookup(table.read(), inactive_lookup, ["author_id"], "left")
    counts = flagged_df.groupBy(arrival_date).agg(
        F.count("*").alias("rows_before"),
        F.count("erased").alias("rows_erased"),
        F.count_distinct("erased").alias("authors_erased"),
    )
    counts_before = save(counts).frame
    table.erase_all_but(flagged_df.filter("erased IS NULL"))
    counts_after = (
        table.read().groupBy(arrival_date).agg(F.count("*").alias("rows_after"))
    )
    return counts_before.join(counts_after, "arrival_date", "left").fillna(
        0, ["rows_after"]
    )
