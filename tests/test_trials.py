"""Tests for loading an experiment's CSV files and comparing classifiers on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tests import textbook_models as textbook
from tests.support import Tables, assert_same_rows, build_parametrize_args, pairwise_auc
from weighbridge.operators.uplift.classifier import PRESETS
from weighbridge.plans import trials, trials_sql
from weighbridge.sources import csv_files

SQL_BY_JOB = {
    trials.trial_csv_load: trials_sql.LOADED_LINES,
    trials.trial_csv_types: trials_sql.COLUMN_TYPES,
}


@pytest.mark.parametrize(**build_parametrize_args(SQL_BY_JOB))
def test_job_matches_sql(spark, tables, job, sql):
    tables.assert_states(job(spark, tables.path), sql)


def test_restoring_files_in_parts_preserves_all_lines(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_LINES_PER_PART", 20)
    result = trials.trial_csv_load(spark, awkward.path, output=str(tmp_path))
    awkward.assert_states(result, trials_sql.LOADED_LINES)

    archived = set(
        awkward.db.sql("SELECT file_name, line_text FROM trial_lines").fetchall()
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert archived.issuperset((row.file_name, row.line_text) for row in quarantined)
    assert (
        len(quarantined) + spark.read.parquet(f"{tmp_path}/trial").count()
        == result.count()
    )


def test_rejects_file_with_reordered_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("size,id\n2,1\n")
    header = csv_files.read_header_line(spark, str(tmp_path))
    with pytest.raises(ValueError, match="header does not conform"):
        csv_files.read_lines(
            spark, str(tmp_path), header, StructType.fromDDL("id int, size int")
        )
    (tmp_path / "usual.csv").write_text("id,size\n1,2\n")
    with pytest.raises(ValueError, match="header does not conform"):
        csv_files.read_header_line(spark, str(tmp_path))


def test_reads_header_from_file_split_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(["id,size", *map(str, range(500))]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        assert csv_files.read_header_line(spark, str(tmp_path)) == "id,size"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reads_valid_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,size\n1,2.5\n2,\n")
    inferred_df = csv_files.read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("id", "int"), ("size", "double")]
    explicit_df = csv_files.read_csv(spark, str(tmp_path), "id string, size double")
    assert_same_rows(explicit_df.collect(), [("1", 2.5), ("2", None)])


def test_compares_all_presets_on_complete_records(spark, tables, short_training):
    rows = trials.model_comparison(spark, tables.path).collect()
    arm_sizes = tables.db.sql(
        f"""SELECT count(*) FILTER (numbers[12] = 1), count(*) FILTER (numbers[12] = 0)
            FROM ({trials_sql.COMPLETE_LINES}) WHERE numbers[13] IN (0, 1)"""
    ).fetchall()
    assert [row.model for row in rows] == list(PRESETS)
    assert {(row.n_treated, row.n_untreated) for row in rows} == set(arm_sizes)
    assert all(row.treated_auc + row.untreated_auc > 1.1 for row in rows)


@pytest.mark.parametrize(("folder", "tolerance"), [("sf0.01", 0.25), ("sf0.1", 0.08)])
def test_full_preset_auc_is_close_to_logistic_regression_baseline(
    spark, data_root, folder, tolerance
):
    sample = Tables(data_root / folder)
    values = np.stack(sample.frame(trials_sql.COMPLETE_LINES).numbers)
    records = pd.DataFrame(values, columns=trials.TRIAL_SCHEMA.names).query(
        "label in (0, 1)"
    )
    report = trials.model_comparison(spark, sample.path).toPandas()
    for treatment, aucs in ((1, report.treated_auc), (0, report.untreated_auc)):
        arm = records[records.treatment == treatment]
        baseline_scores = textbook.fit_logistic_mle(arm, textbook.FEATURES, "label")(
            arm
        )
        assert (abs(aucs - pairwise_auc(baseline_scores, arm.label)) < tolerance).all()


def test_loads_csv_export_and_compares_models(spark, tmp_path):
    valid = [
        f'{i % 2},"Nº {i}, ""a""",{int(i % 4 > 1)},"{i % 4}.5"' for i in range(200)
    ]
    invalid = [
        "2,007,1,1",
        ",no arm,1,1",
        "1,empty,0,",
        "1,nan,0,NaN",
        "1,huge,0,1e999",
    ]
    folder = tmp_path / "export"
    report_path = f"{tmp_path}/report"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "\n".join(['"treatment","id","label","a.b"', *valid[1:], *invalid])
    )

    loaded = {
        row.id: row for row in trials.trial_export_load(spark, str(folder)).collect()
    }
    assert len(loaded) == 204 and loaded["007"][1:] == (2, 1, "bad_code", None, None)
    assert loaded['Nº 3, "a"'][1:] == (1, 1, "ok", [3.5], 199 / 100)
    assert {loaded[name].status for name in ("empty", "nan", "huge")} == {"bad_feature"}

    comparison_df = trials.model_comparison(
        spark,
        "",
        csv_dir=str(folder),
        models=["LogisticRegression"],
        report=report_path,
    )
    assert comparison_df.collect() == [("LogisticRegression", 100, 99, 1.0, 1.0)]
    status_counts = {"ok": 199, "bad_code": 2, "bad_feature": 2, "bad_value": 1}
    assert dict(spark.read.parquet(report_path).collect()) == status_counts


def test_infers_features_from_header_and_excludes_id(spark, tmp_path):
    # The id leaks the label and the feature is constant. The control arm has a single class.
    lines = [f"{i},{int(i >= 100)},1,1" for i in range(200)] + [
        f"{i},0,0,1" for i in range(50)
    ]
    (tmp_path / "own.csv").write_text("\n".join(["id,label,treatment,visits", *lines]))
    comparison_df = trials.model_comparison(
        spark, "", csv_dir=str(tmp_path), models=["LogisticRegression"]
    )
    assert comparison_df.collect() == [("LogisticRegression", 200, 50, 0.5, None)]


def write_trial_archive(spark, folder, headers: list[str]) -> str:
    """Write synthetic ``trial_lines``: per header, a file of four valid lines and one malformed."""
    lines = []
    for file_no, header in enumerate(headers):
        body = [f"{4 * file_no + i},{i % 2},{i // 2},{i % 2}" for i in range(4)]
        lines += [
            (f"{file_no}.csv", n, text)
            for n, text in enumerate([header, *body, "1,x"], 1)
        ]
    df = spark.createDataFrame(
        lines, "file_name string, line_no long, line_text string"
    )
    df.write.parquet(f"{folder}/trial_lines.parquet")
    return str(folder)


def test_comparison_compacts_small_files_without_losing_lines(
    spark, tmp_path, monkeypatch
):
    header = "id,visits,treatment,label"
    data_dir = write_trial_archive(
        spark, tmp_path, [header] * 298 + [f"\ufeff{header}"] * 2
    )
    monkeypatch.setattr(csv_files, "_FEWEST_SHELVES", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(
        trials, "new_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    comparison_df = trials.model_comparison(
        spark, data_dir, models=["LogisticRegression"]
    )
    assert comparison_df.collect() == [("LogisticRegression", 600, 600, 1.0, 1.0)]
    status_counts = dict(spark.read.parquet(f"{tmp_path}/record-statuses").collect())
    assert status_counts == {"ok": 1200, "field_count": 300}
    assert len(list((tmp_path / "trial-csv").rglob("part-*"))) == 3


def test_compaction_does_not_hide_header_mismatch(spark, tmp_path):
    headers = ["id,visits,treatment,label"] * 999 + ["id,visits,label,treatment"]
    with pytest.raises(ValueError, match="does not conform"):
        trials.model_comparison(spark, write_trial_archive(spark, tmp_path, headers))


def test_rejects_unknown_model_before_reading_input(spark):
    with pytest.raises(ValueError, match="Unknown model 'Forest'"):
        trials.model_comparison(spark, "nowhere", models=["GBT", "Forest"])
