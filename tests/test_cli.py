"""Tests for the CLI and the session's shared directory."""

from types import SimpleNamespace

import pytest

from kerbflow.catalog import discover_jobs
from kerbflow.cli import build_parser, main
from kerbflow.session import SHARED_DIR_SETTING, clone_session, get_shared_dir
from kerbflow.sinks.output import OutputFolder
from tests.compare import read_data_lines


def test_help_lists_all_jobs_and_excludes_helpers():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
    assert "surcharge_from_folders" in help_text
    assert "state_partitions" not in help_text


def test_cli_options_are_passed_to_job(spark, golden_dir, output_dir, capsys):
    location_args = ["--box", "103.6", "104.1", "1.2", "1.5", "--stations", "S01"]
    main(
        [
            "hourly_surcharge",
            "--data-dir",
            golden_dir,
            "--output-dir",
            output_dir,
            *location_args,
        ]
    )
    assert read_data_lines(f"{output_dir}/surcharge") == ["2024-03-01T08,6,536,1,89"]
    assert "2024-03-01T08" in capsys.readouterr().out


def test_save_in_option_writes_job_result_to_parquet(spark, golden_dir, output_dir):
    options = [
        "--data-dir",
        golden_dir,
        "--batches",
        "1",
        "--save-in",
        output_dir,
        "--show",
        "0",
    ]
    main(["stream_sliding_supply", *options])
    assert spark.read.parquet(f"{output_dir}/stream_sliding_supply").count() == 15


def test_output_defaults_to_unique_path_in_shared_dir(spark):
    assert OutputFolder.of(spark, None).path.startswith(get_shared_dir(spark))
    assert OutputFolder.of(spark, None).path != OutputFolder.of(spark, None).path


def test_cluster_session_requires_shared_dir_setting():
    # Stub a SparkSession running on a cluster.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_DIR_SETTING: "hdfs:///shared"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "some.setting": "on"}
    nested_clone = clone_session(clone_session(spark, overrides), {})
    assert nested_clone.conf.getAll == original_conf | overrides
    assert spark.conf.getAll == original_conf
