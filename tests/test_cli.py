"""End-to-end CLI tests covering config loading, console output and stored results."""

from pathlib import Path

import pytest

from murmurlake.cli import main
from murmurlake.lake import Lake
from murmurlake.operators.marts import union_marts
from murmurlake.plans.backfill import encode_json_events
from murmurlake.settings import InputSource, Settings
from murmurlake.streaming.silver import bronze_to_silver
from tests.support import add, assert_tables_equal, dataset_path, post, run_sql, values


def test_example_config_loads():
    settings = Settings.load(
        str(Path(__file__).parent.parent / "examples" / "lake.toml")
    )
    assert settings.inputs["tech_keywords"] == InputSource(
        "hdfs:///config/keywords", "json"
    )


def test_default_streaming_settings():
    settings = Settings("anywhere")
    assert (settings.live, settings.starting_offsets) == (True, "latest")
    assert settings.refresh_seconds == 10


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("refresh = 5", "Unknown settings.*refresh"),
        ("scorer = 'guess'", "scorer must be one of"),
        ("inputs.posts = { path = 'somewhere' }", "Unknown inputs: posts"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, line, complaint):
    (tmp_path / "lake.toml").write_text(f"root = 'anywhere'\n{line}")
    with pytest.raises(ValueError, match=complaint):
        Settings.load(str(tmp_path / "lake.toml"))


def test_runs_pipeline_and_queries_results_from_single_config(spark, tmp_path, capsys):
    data_dir = dataset_path("sf0.001")
    config = tmp_path / "lake.toml"
    config.write_text(f"""root = '{tmp_path}/lake'
        state_partitions = 2
        tables.gold = '{tmp_path}/marts'
        checkpoints.silver = '{tmp_path}/state'
        inputs.firehose_messages.path = '{data_dir}/firehose_messages.parquet'
        inputs.model_weights.path = '{data_dir}/model_weights.parquet'""")

    def run_cli(*args):
        main(["--config", str(config), *args])
        return capsys.readouterr().out

    run_cli("--catch-up", "chain")
    lake = Lake(spark, Settings.load(str(config)))
    assert_tables_equal(
        union_marts(lake.gold.read()), run_sql("medallion_end_to_end", data_dir)
    )
    assert (tmp_path / "marts").is_dir() and (tmp_path / "state" / "commits").is_dir()
    assert "kpi" in run_cli("dashboard")
    assert "overwrite" in run_cli("history", "gold")
    assert "neutral" in run_cli("read", "sentiment_summary", "--version", "0")
    assert "chatgpt" in run_cli(
        "sql", "SELECT DISTINCT technology FROM technology_events"
    )
    assert "valid" in run_cli("validate")
    assert "silver" in run_cli("query", "batch_duration_stats")

    run_cli("--output", str(tmp_path / "sample"), "query", "sample_posts")
    assert spark.read.parquet(str(tmp_path / "sample")).count() > 0


def test_dry_run_applies_settings_without_writing_tables_or_using_broker(
    spark, lake, tmp_path
):
    add(
        lake,
        "bronze_events",
        [post(n, event_id="a", author_id=a) for n, a in enumerate("xyx")],
    )
    config = tmp_path / "lake.toml"
    config.write_text(f"""root = '{lake.settings.root}'
        bootstrap_servers = 'broker.example.org:9092'
        dedup_keys = ['author_id', 'event_id']
        tables.tech_events = '{tmp_path}/silver'
        checkpoints.silver = '{tmp_path}/state'""")
    files_before = set(tmp_path.rglob("*"))
    assert values(bronze_to_silver(spark, str(config)), "offset") == [0, 1]
    assert encode_json_events(spark, str(config)).count() == 3
    assert set(tmp_path.rglob("*")) == files_before


def test_maintenance_commands(lake, tmp_path, capsys):
    config = tmp_path / "lake.toml"
    config.write_text(f"root = '{lake.settings.root}'\ntable_format = 'versioned'")

    def run_cli(*args):
        main(["--config", str(config), *args])

    add(
        lake,
        "sentiment_events",
        [post(n, "good", sentiment="positive") for n in range(3)],
    )
    add(lake, "bronze_events", [post(1, "good spark"), post(2, "weather")])
    for command in (
        "train",
        "backfill",
        "rebuild",
        "rescore",
        "republish",
        "gold",
        "check",
    ):
        run_cli(command)
    run_cli("audit")
    run_cli("compact", "bronze_events")
    assert "technology_trends" in capsys.readouterr().out
    for post_count, command in enumerate(["merge", "restate"], start=2):
        add(lake, "sentiment_events", [post(post_count, sentiment="positive")])
        run_cli(command, "2026-03-02")
        run_cli("audit")
        assert values(lake.gold.read()["technology_trends"]) == [
            ("spark", "positive", post_count)
        ]
    assert values(lake.table("topic_records").read(), "offset") == [1, 2]

    add(lake, "sentiment_events", [post(3, sentiment_score=87.0)])
    for failing_args in (["check"], ["audit"], ["merge", "2026-03-03"]):
        with pytest.raises(SystemExit):
            run_cli(*failing_args)
    assert "score_in_range: 1 violations in 4 posts" in capsys.readouterr().out
