"""Tests for the CLI and scratch storage of intermediate results."""

from datetime import datetime
from types import SimpleNamespace
from unittest import mock

import pytest

from frostline import cli
from frostline.sources import files
from frostline.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_tables,
    get_scratch_root,
    materialization_scope,
)
from frostline.sources.warehouse import Warehouse


def test_cli_parses_job_parameters():
    parse = cli.build_parser().parse_args
    args = parse(["spoilage_classifier", "in", "--train-before", "2024-05-06"])
    assert (args.train_before, args.out_dir) == (datetime(2024, 5, 6), None)
    assert parse(["stream_container_summary", "in", "--keep-running"]).keep_running
    audit_args = parse(["reroute_alert_audit", "in", "--as-of", "2024-05-06"])
    assert audit_args.as_of == datetime(2024, 5, 6)
    assert (
        parse(["load_telemetry_topic", "kafka://broker:9092"]).topics
        == "kafka://broker:9092"
    )


def test_cli_prints_or_writes_result(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["quality_report", awkward_dir]) == 0
    assert "accepted_values" in capsys.readouterr().out
    assert (
        cli.main(["quality_report", awkward_dir, "--result", str(tmp_path / "report")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 11


@pytest.mark.usefixtures("spark")
def test_cli_exits_nonzero_when_quality_checks_fail(awkward_dir, capsys):
    assert cli.main(["gated_alerts", awkward_dir, "--strict"]) == 1
    assert "no alerts were sent" in capsys.readouterr().err


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert Warehouse(spark).root.startswith(checkpoint_dir)
    assert Warehouse(spark).root != Warehouse(spark).root


def test_cleanup_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_tables(spark, "step") as store, materialization_scope(spark):
        temp_paths = [
            *store(spark.range(3)).inputFiles(),
            *materialize(outer_df, "copy").inputFiles(),
        ]
    assert temp_paths and not any(files.exists(spark, path) for path in temp_paths)
    assert outer_df.count() == 3


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    context = mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    context.setCheckpointDir.assert_not_called()
