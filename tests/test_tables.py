"""Tests for table versioning, upserts, external inputs and scratch storage."""

import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from murmurlake.functions.measures import sums_by
from murmurlake.schemas import LONG, record
from murmurlake.session import MIN_LISTING_TASKS
from murmurlake.settings import InputSource
from murmurlake.sources.inputs import read_table
from murmurlake.sources.partitioned import PartitionedTable
from murmurlake.sources.storage import Folder, save, create_scratch_folder
from murmurlake.sources.versions import (
    Batch,
    VersionNotFoundError,
    VersionLog,
    WriteConflictError,
)
from murmurlake.streaming.runner import start_stream
from tests.support import add, catch_up, frame, post, values


def copy_silver(lake):
    target_table = lake.table("copies", lake.table("tech_events").schema)
    return start_stream(
        lake, "copy", lake.stream("tech_events", "copy"), target_table.append
    )


def read_copied_offsets(lake):
    catch_up(lake, copy_silver)
    return values(
        lake.table("copies", lake.table("tech_events").schema).read(), "offset"
    )


def test_all_versions_are_readable_and_listed_in_history(spark, lake):
    table = lake.table("tech_events")
    assert table.read().count() == table.versions.history().count() == 0
    add(lake, "tech_events", [post(1), post(2)])
    add(lake, "tech_events", [post(3)])
    table.overwrite(frame(spark, [post(4)]))

    assert [values(table.read(n), "offset") for n in range(3)] == [
        [1, 2],
        [1, 2, 3],
        [4],
    ]
    assert values(read_table(spark, lake.settings.root, "tech_events"), "offset") == [4]
    history = table.versions.history()
    assert values(history, "version", "operation", "rows_added", "rows_total") == [
        (0, "append", 2, 2),
        (1, "append", 1, 3),
        (2, "overwrite", 1, 1),
    ]
    commit_times = [ts for _, ts in values(history, "version", "committed_at")]
    assert commit_times == sorted(commit_times)


@pytest.mark.parametrize("version", [-1, 1])
def test_reading_nonexistent_version_raises(lake, version):
    add(lake, "tech_events", [post(1)])
    with pytest.raises(VersionNotFoundError):
        lake.table("tech_events").read(version)


def test_snapshot_is_isolated_from_later_commits(lake):
    add(lake, "tech_events", [post(1)])
    snapshot = lake.table("tech_events").read()
    add(lake, "tech_events", [post(2)])
    assert values(snapshot, "offset") == [1]


def test_replayed_or_empty_batch_creates_no_version(spark, lake):
    df = frame(spark, [post(1)])
    assert lake.table("tech_events").append(df, Batch("job", 0)).version == 0
    assert lake.table("tech_events").append(df, Batch("job", 0)) is None
    assert lake.table("tech_events").append(df.limit(0), Batch("job", 1)) is None
    assert lake.table("tech_events").append(df, Batch("other job", 0)).version == 1


def test_failed_write_exposes_no_partial_data(spark, lake):
    add(lake, "tech_events", [post(1)])
    failing_expr = F.when(F.col("offset") == 3, F.raise_error("disk full")).otherwise(
        "fine"
    )
    df = (
        frame(spark, [post(2), post(3)]).repartition(2).withColumn("text", failing_expr)
    )
    with pytest.raises(Exception, match="disk full"):
        lake.table("tech_events").overwrite(df)
    assert (
        values(lake.table("tech_events").read(), "offset")
        == read_copied_offsets(lake)
        == [1]
    )


def inject_concurrent_write(monkeypatch, target, method_name, concurrent_write):
    """Patch a method so that `concurrent_write` runs once, just before its next call."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        concurrent_write()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


@pytest.mark.parametrize("moment", [(VersionLog, "publish"), (Folder, "move_to")])
def test_append_commits_next_version_after_concurrent_write(lake, monkeypatch, moment):
    inject_concurrent_write(
        monkeypatch, *moment, lambda: add(lake, "tech_events", [post(1)])
    )
    add(lake, "tech_events", [post(2)])
    table = lake.table("tech_events")
    assert [values(table.read(n), "offset") for n in range(2)] == [[1], [1, 2]]
    assert read_copied_offsets(lake) == [1, 2]


@pytest.mark.parametrize(
    ("operation", "batch"),
    [("merge", None), ("overwrite", None), ("append", Batch("job", 0))],
)
def test_rejects_write_that_would_duplicate_or_lose_rows(
    lake, monkeypatch, operation, batch
):
    def append_concurrently():
        lake.table("tech_events").append(frame(lake.spark, [post(1)]), batch)

    inject_concurrent_write(monkeypatch, Folder, "move_to", append_concurrently)
    with pytest.raises(WriteConflictError):
        getattr(lake.table("tech_events"), operation)(
            frame(lake.spark, [post(2)]), batch
        )
    assert values(lake.table("tech_events").read(), "offset") == [1]


def test_rewrite_preserves_concurrent_appends_and_validates_row_count(lake):
    table = lake.table("tech_events")
    add(lake, "tech_events", [post(1), post(2)])
    snapshot = table.read()
    commits = table.live_commits()
    add(lake, "tech_events", [post(3)])
    with pytest.raises(ValueError, match="has 1 rows"):
        table.rewrite(snapshot.limit(1), commits)
    assert table.rewrite(snapshot, commits).rows_total == 3
    with pytest.raises(WriteConflictError):
        table.rewrite(snapshot, commits)
    assert values(table.read(), "offset") == [1, 2, 3]


def test_stream_reads_initial_snapshot_then_only_appends(spark, lake):
    table = lake.table("tech_events")
    add(lake, "tech_events", [post(1)])
    table.overwrite(frame(spark, [post(2)]))
    assert read_copied_offsets(lake) == [2]
    add(lake, "tech_events", [post(3)])
    table.rewrite(table.read(), table.live_commits())
    assert read_copied_offsets(lake) == [2, 3]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    schema = record(key=LONG, amount=LONG)
    table = PartitionedTable(lake.folder("sums"), schema, F.expr("key div 10"))

    def merge(keys, batch_id):
        changes = frame(spark, [{"key": key, "amount": 1} for key in keys], schema)
        sum_by_key = partial(sums_by, keys=["key"], measures=["amount"])
        return table.merge(changes, sum_by_key, Batch("job", batch_id))

    assert table.read().count() == 0
    assert merge([1, 2, 2, 15, -20], 0).rows_added == 4
    assert merge([1, 3], 1).rows_added == 3
    assert merge([1, 3], 1) is merge([], 2) is None
    assert values(table.read()) == [(-20, 1), (1, 2), (2, 2), (3, 1), (15, 1)]
    assert len(table.read().inputFiles()) == 3


def test_external_input_supports_other_formats_but_not_time_travel(
    spark, lake, tmp_path
):
    frame(spark, [post(1)], "tech_events").write.json(str(tmp_path / "export"))
    lake = lake.with_settings(
        inputs={"tech_events": InputSource(str(tmp_path / "export"), "json")}
    )
    assert (
        values(lake.source("tech_events").read(), "offset")
        == read_copied_offsets(lake)
        == [1]
    )
    with pytest.raises(ValueError, match="no versions"):
        lake.source("tech_events").read(0)


def test_save_collects_metrics_and_cleans_up_on_exit(spark):
    with save(spark.range(10), largest=F.max("id")) as saved:
        assert (saved.rows, saved.measures["largest"], saved.frame.count()) == (
            10,
            9,
            10,
        )
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", checkpoint_dir)
        assert Path(saved.folder.path).parent == Path(checkpoint_dir)
    assert not saved.folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_file_listing_task_count_is_bounded_with_many_versions(spark, lake):
    def get_max_stage_tasks(job_group):
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return max(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )

    task_limit = max(MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    table = lake.table("tech_events")
    num_versions = 2 * task_limit
    add(lake, "tech_events", [post(1)])
    for _ in range(1, num_versions):
        staging_dir = table.versions.draft()
        shutil.copytree(
            table.versions.folder_of(0).path, staging_dir.path, dirs_exist_ok=True
        )
        table.versions.publish(staging_dir, "append", 1)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "reading")
    assert table.read().count() == num_versions
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_stage_tasks("reading") <= task_limit

    stream = copy_silver(lake)
    stream.wait()
    assert get_max_stage_tasks(stream.query.runId) <= task_limit
    assert read_copied_offsets(lake) == [1] * num_versions
