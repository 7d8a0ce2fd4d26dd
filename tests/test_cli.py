"""Tests for the command-line interface."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from reelforge import cli
from reelforge.cli import discover_jobs, main
from reelforge.operators.learning.models import RatingRegressor


def test_every_job_has_complete_help_text(capsys):
    for job_name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([job_name, "--help"])
        help_text = " ".join(capsys.readouterr().out.split())
        assert (
            "--save" in help_text and cli.DEFAULT_OPTION_HELP not in help_text
        ), job_name


def test_option_without_help_text_still_parses(monkeypatch):
    monkeypatch.delitem(cli._OPTION_HELP, "seed")
    assert (
        cli.build_parser()
        .parse_args(["split_by_user", "--data-dir", "data", "--seed", "7"])
        .seed
        == 7
    )


def test_package_runs_as_module():
    help_text = subprocess.check_output(
        [sys.executable, "-m", "reelforge", "--help"], cwd=Path(cli.__file__).parents[1]
    )
    assert b"validate_rating_model" in help_text


def test_passes_options_to_job_and_saves_result(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "split_by_user",
                "--data-dir",
                odd_dir,
                "--train-share",
                "1",
                "--save",
                out_dir,
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert {row.side for row in spark.read.parquet(out_dir).collect()} == {"train"}
    assert main(["split_by_user", "--data-dir", odd_dir, "--save", out_dir]) == 2


def test_tree_options_override_the_preset(spark, odd_dir, tmp_path):
    options = [
        "--data-dir",
        odd_dir,
        "--model-dir",
        str(tmp_path),
        "--preset",
        "full",
        "--trees",
        "2",
        "--depth",
        "2",
    ]
    assert main(["train_rating_regressor", *options]) == 0
    trees = RatingRegressor.load(spark, str(tmp_path)).trees
    assert (trees.getNumTrees, trees.getStepSize()) == (2, 0.01)


def test_missing_table_logs_error_and_exits_with_code_2(spark, tmp_path, caplog):
    assert main(["yearly_trends", "--data-dir", str(tmp_path)]) == 2
    assert "The table 'movies' is not in" in caplog.text


def test_failed_model_validation_exits_with_code_1(spark, odd_dir, trained):
    assert (
        main(
            [
                "validate_rating_model",
                "--data-dir",
                odd_dir,
                "--model-dir",
                trained.folder,
            ]
        )
        == 1
    )


def test_successful_model_validation_exits_with_code_0(spark, sample_dir, trained):
    assert (
        main(
            [
                "validate_rating_model",
                "--data-dir",
                sample_dir,
                "--model-dir",
                trained.folder,
            ]
        )
        == 0
    )
