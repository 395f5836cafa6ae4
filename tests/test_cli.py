"""Tests for the command-line interface."""

import pytest

from weighbridge import cli


def run_cli(spark, *argv: str) -> None:
    cli.run_job(spark, cli.build_parser().parse_args(argv))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_passes_policy_options_to_job_and_saves_result(spark, sample, tmp_path):
    target_args = ["--value-target", "0", "--count-target", "0"]
    run_cli(
        spark,
        "discount_budget",
        sample.path,
        *target_args,
        "--cap",
        "0",
        "--save",
        f"{tmp_path}/out",
    )
    (budget,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert (budget.used1, budget.available, budget.multiplier) == (0, 0, 1)


def test_accepts_multi_value_options_and_prints_result(spark, sample, capsys):
    run_cli(spark, "records_zip", sample.path, "--fields", "qty", "code")
    header = capsys.readouterr().out.splitlines()[1].replace(" ", "")
    assert header == "|row_id|pos|header_id|list_name|qty|code|"


def test_saved_model_reproduces_scores_in_separate_run(spark, awkward_dir, tmp_path):
    model_args = ["--model-dir", f"{tmp_path}/model"]
    run_cli(
        spark,
        "model_save_load",
        str(awkward_dir),
        *model_args,
        "--save",
        f"{tmp_path}/first",
    )
    run_cli(
        spark,
        "model_score",
        str(awkward_dir),
        *model_args,
        "--save",
        f"{tmp_path}/later",
    )
    first_run_df = spark.read.parquet(f"{tmp_path}/first").drop("loaded_prob")
    assert sorted(first_run_df.collect()) == sorted(
        spark.read.parquet(f"{tmp_path}/later").collect()
    )


def test_parses_dict_options_as_json():
    parse_args = cli.build_parser().parse_args
    assert parse_args(["model_tuning", "t", "--grid", '{"MLP": [{}]}']).grid == {
        "MLP": [{}]
    }
    assert parse_args(
        ["ahp_consistency", "t", "--random-index", '{"3": 0.5}']
    ).random_index == {3: 0.5}


def test_exits_when_required_option_is_missing():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["model_score", "tables"])
