"""Test that reruns overwrite their own output and that writers never overwrite unrelated data."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from weighbridge.operators.uplift.classifier import Classifier
from weighbridge.sources.json_lines import write_documents
from weighbridge.sources.tables import (
    replace_table,
    create_small_dataframe,
    write_table,
)


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, [("{}", 1)], "document string, `a.b` int")


def save_model(rows, path):
    model = PipelineModel([VectorAssembler(inputCols=["x"])])
    Classifier.of(model).save(rows.sparkSession, path)


@pytest.mark.parametrize(
    "write", [write_table, replace_table, write_documents, save_model]
)
@pytest.mark.parametrize("target", [".", "offers.parquet", "offers.parquet/part-0"])
def test_unrelated_data_is_never_overwritten(rows, tmp_path, write, target):
    existing_file = tmp_path / "offers.parquet" / "part-0"
    existing_file.parent.mkdir()
    existing_file.write_text("kept")
    with pytest.raises((FileExistsError, AnalysisException)):
        write(rows, str(tmp_path / target))
    assert existing_file.read_text() == "kept"


def test_output_is_overwritten_unless_directory_has_unrelated_files(rows, tmp_path):
    assert replace_table(rows.union(rows), str(tmp_path)).count() == 2
    assert replace_table(rows, str(tmp_path)).collect() == [("{}", 1)]
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(rows, str(tmp_path))


def test_interrupted_write_can_be_retried(rows, tmp_path):
    (tmp_path / "_temporary").mkdir()
    assert replace_table(rows, str(tmp_path)).count() == 1
