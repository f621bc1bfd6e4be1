"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from aidlens import cli
from tests.support import rows_of


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


@pytest.mark.parametrize(
    "arguments", [[], *[[name] for name in cli.JOBS]], ids=" ".join
)
def test_help_prints_usage_for_every_job(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0
    assert "usage: aidlens" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.JOBS if f"`{name}`" not in readme] == []


def test_conf_options_are_passed_to_session(spark, tiny_dir, monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda _, settings: captured_conf.update(settings) or spark,
    )
    assert (
        cli.main(
            [
                "population_counts",
                tiny_dir,
                "--conf",
                "spark.a=1",
                "--conf",
                "spark.b=x=y",
            ]
        )
        == 0
    )
    assert captured_conf == {"spark.a": "1", "spark.b": "x=y"}


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    options = [
        "--output-dir",
        f"{tmp_path}/out",
        "--years",
        "2021",
        "2024",
        "--save-result",
        f"{tmp_path}/result",
    ]
    assert cli.main(["staging_layer_build", awkward_dir, *options]) == 0
    for subdir in ("out/staging", "result"):
        assert {
            row["anio"] for row in rows_of(spark.read.parquet(f"{tmp_path}/{subdir}"))
        } == {2021, 2024}


def test_mapping_options_are_parsed_as_json(awkward_dir, capsys):
    assert (
        cli.main(
            [
                "request_admission",
                awkward_dir,
                "--limits",
                '{"/health": 1}',
                "--show",
                "5000",
            ]
        )
        == 0
    )
    rejected_lines = [
        line for line in capsys.readouterr().out.splitlines() if "false" in line
    ]
    assert rejected_lines and all("/health" in line for line in rejected_lines)


def test_dict_results_are_printed_as_json(tiny_dir, capsys):
    assert cli.main(["describe_model", tiny_dir]) == 0
    assert json.loads(capsys.readouterr().out)["threshold"] == 0.42


def test_failed_strict_check_returns_nonzero_exit_code(awkward_dir, capsys):
    assert cli.main(["monitoring_consistency_check", awkward_dir, "--strict"]) == 1
    assert "not equal" in capsys.readouterr().err
