"""Test building records and JSON documents from parallel arrays."""

import json

import pytest

from tests.support import build_parametrize_args, get_physical_plan
from weighbridge.operators import documents
from weighbridge.operators.records import records_as_maps, zip_records
from weighbridge.plans import records, records_sql
from weighbridge.sources.tables import create_small_dataframe

SQL_BY_JOB = {
    records.records_zip: records_sql.RECORDS,
    records.records_as_maps: records_sql.RECORD_MAPS,
    records.records_shape_audit: records_sql.SHAPE_AUDIT,
    records.records_code_totals: records_sql.CODE_TOTALS,
    records.records_documents: records_sql.DOCUMENTS,
    records.records_table_documents: records_sql.CUSTOMER_HISTORIES,
    records.records_document_pages: records_sql.DOCUMENT_PAGES,
    records.records_documents_readback: records_sql.DOCUMENT_ARRAYS,
}

ARRAY_SHAPE_CASES = {
    "rows in order": (
        [(["p", "q"], ["1", "2"]), (["r"], ["3"])],
        [("p", "1"), ("q", "2"), ("r", "3")],
    ),
    "null elements": ([(["p", None], [None, None])], [("p", None), (None, None)]),
    "unequal lengths": ([(["p", "q"], ["1"])], [("p", "1"), ("q", None)]),
    "a null array": ([(["p"], None)], []),
    "empty arrays": ([([], [])], []),
}


@pytest.mark.parametrize(**build_parametrize_args(SQL_BY_JOB))
def test_job_matches_reference_sql(spark, tables, job, sql):
    tables.assert_states(job(spark, tables.path), sql)


@pytest.mark.parametrize(
    ("rows", "expected"), ARRAY_SHAPE_CASES.values(), ids=ARRAY_SHAPE_CASES
)
def test_zips_all_columns_with_special_characters_in_names(spark, rows, expected):
    df = create_small_dataframe(
        spark, rows, "`item.name` array<string>, `how many` array<string>"
    )
    assert [row[1:] for row in zip_records(df).collect()] == expected
    assert [row.record for row in records_as_maps(df).collect()] == [
        {"item.name": name, "how many": count} for name, count in expected
    ]


@pytest.mark.parametrize("chosen", [["words", "number"], ["numbers"], ["absent"], []])
def test_zip_records_requires_string_array_columns(spark, chosen):
    df = create_small_dataframe(
        spark, [], "words array<string>, number long, numbers array<int>"
    )
    with pytest.raises(ValueError):
        zip_records(df, chosen)


def test_nested_lists_allow_any_name_and_replace_same_named_columns(spark):
    headers = create_small_dataframe(
        spark, [(1, "old", None)], "id long, notes string, size int"
    )
    list_rows = create_small_dataframe(
        spark,
        [(9, 1, "notes", ["late"]), (2, 1, "notes", ["early", None])],
        "row_id long, id long, list_name string, text array<string>",
    )
    fragments = documents.build_array_fragments(list_rows, "id", ["text"])
    (row,) = documents.nest_documents(
        headers, fragments, "id", ["notes", 'é"']
    ).collect()
    assert row.document == (
        '{"id":1,"size":null,"notes":[{"text":"early"},{"text":null},{"text":"late"}],"é\\"":[]}'
    )


def test_nest_tables_supports_different_schema_per_list(spark):
    key_schema = "id long, row_id long"
    array_type = "array<string>"
    list_tables = {
        "tags": create_small_dataframe(
            spark, [(1, 1, ["new"])], f"{key_schema}, tag {array_type}"
        ),
        "sizes": create_small_dataframe(
            spark, [(1, 1, ["2"], [])], f"{key_schema}, w {array_type}, h {array_type}"
        ),
    }
    (row,) = documents.nest_tables(
        create_small_dataframe(spark, [(1,)], "id long"), list_tables, "id"
    ).collect()
    assert row == (1, 2, '{"id":1,"tags":[{"tag":"new"}],"sizes":[{"w":"2","h":null}]}')


def test_rerun_overwrites_output_with_compact_json_lines(spark, awkward, tmp_path):
    for list_names in (["fees"], ["goods"]):
        result = records.records_documents(
            spark, awkward.path, lists=list_names, output=f"{tmp_path}/out"
        )
    text = "".join(
        file.read_text(encoding="utf-8") for file in tmp_path.glob("out/part-*")
    )
    lines = text.split("\n")[:-1]
    assert sorted(lines) == sorted(row.document for row in result.collect())
    for line in lines:
        assert line == json.dumps(
            json.loads(line), ensure_ascii=False, separators=(",", ":")
        )


def test_records_zip_avoids_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(records.records_zip(spark, sample.path))
