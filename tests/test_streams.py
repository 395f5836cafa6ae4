"""Streaming jobs and upsert tables: final results and recovery from mid-batch failures."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import Tables, assert_same_rows, build_parametrize_args, pairwise_auc
from weighbridge.operators.ahp.hierarchy import Hierarchy
from weighbridge.operators.timeseries import merge
from weighbridge.plans import (
    ahp_sql,
    records_sql,
    streams,
    streams_sql,
    timeseries,
    timeseries_sql,
    uplift,
    uplift_sql,
)
from weighbridge.plans.records import RECORD_FIELDS, HEADER_KEY, LIST_NAMES
from weighbridge.sources import workspace
from weighbridge.sources.batch_table import AppendOnlyTable, UpsertTable
from weighbridge.sources.schemas import STREAM_SCHEMAS
from weighbridge.sources.tables import read_table, create_small_dataframe
from weighbridge.streaming import ahp, records
from weighbridge.streaming.job import (
    StreamJob,
    create_append_job,
    backfill,
    deduplicate_by_id,
    read_inbox,
)
from weighbridge.streaming.uplift import monthly_auc

SQL_BY_JOB = {
    streams.stream_discount_pricing: streams_sql.PORTFOLIO_QUOTES,
    streams.stream_discount_spend: streams_sql.MONTHLY_SPEND,
    streams.stream_discount_first_come: streams_sql.FIRST_COME_DECISIONS,
    streams.stream_records_zip: records_sql.RECORDS,
    streams.stream_documents_upsert: streams_sql.RECEIVED_DOCUMENTS,
    streams.stream_ahp_weights: ahp_sql.LEAF_WEIGHTS,
}


class SimulatedFailure(Exception):
    """An injected failure that interrupts a job."""


def write_partial_snapshot(tables: Tables, folder: Path) -> str:
    """Write an earlier snapshot, omitting the latest offers and some rows of the other streams."""
    conditions = {name: "hash(#1) % 4 > 0" for name in STREAM_SCHEMAS}
    conditions["offers"] = "offer_id < (SELECT median(offer_id) FROM offers)"
    for name in [*STREAM_SCHEMAS, "portfolios", "subjects", "criteria", "doc_headers"]:
        rows = tables.db.sql(f"FROM {name} WHERE {conditions.get(name, 'true')}")
        pq.write_table(rows.to_arrow_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def interrupted(spark, tables, tmp_path, tmp_path_factory, monkeypatch):
    """Interrupt a job on partial input, then restart it on the full input with the same checkpoint.

    The failure leaves the second micro-batch written but not committed.
    """

    def run(job, data_dir: str):
        catch_up = StreamJob.catch_up
        commit_file = tmp_path / "checkpoint" / "commits" / "1"

        def catch_up_then_fail(self: StreamJob) -> None:
            catch_up(self)
            if commit_file.exists():
                commit_file.unlink()
                commit_file.with_name(".1.crc").unlink(missing_ok=True)
                raise SimulatedFailure

        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(StreamJob, "catch_up", catch_up_then_fail)
            job(
                spark,
                write_partial_snapshot(tables, tmp_path_factory.mktemp("part")),
                folder=str(tmp_path),
            )
        return job(spark, data_dir, folder=str(tmp_path))

    return run


@pytest.fixture
def cut_before_marker(monkeypatch):
    """Fail once, after the named folder's data files are written but before its commit marker."""

    def inject_failure(folder: str) -> None:
        touch = workspace.touch

        def fail_once(spark, path: str) -> None:
            if f"/{folder}/" in path:
                monkeypatch.setattr(workspace, "touch", touch)
                raise SimulatedFailure
            touch(spark, path)

        monkeypatch.setattr(workspace, "touch", fail_once)

    return inject_failure


@pytest.mark.parametrize(**build_parametrize_args(SQL_BY_JOB))
def test_job_matches_sql_after_batch_replay(tables, interrupted, job, sql):
    tables.assert_states(interrupted(job, tables.path), sql)


def test_streaming_uplift_matches_batch(spark, tables, interrupted):
    stream_df = interrupted(streams.stream_uplift_scoring, tables.path)
    batch_df = uplift.uplift_scores(spark, tables.path).distinct()
    assert_same_rows(stream_df.collect(), batch_df.collect())


def test_streaming_granger_matches_batch(spark, tables, interrupted):
    stream_df = interrupted(streams.stream_granger_monitor, tables.path)
    batch_df = (
        timeseries.ts_granger(spark, tables.path)
        .drop("p_var")
        .selectExpr("*", "p_ssr < 0.05")
    )
    assert_same_rows(stream_df.collect(), batch_df.collect(), 1e-7, 1e-9)


def test_auc_monitor_counts_each_score_once(tables, interrupted):
    scores = tables.frame(uplift_sql.ALL_LABELED_SCORES)
    monthly_groups = scores.groupby(
        ["side", scores.scored_at.dt.to_period("M").dt.start_time.dt.date]
    )
    expected = [
        (
            *key,
            *np.bincount(rows.label, minlength=2)[::-1],
            pairwise_auc(rows.score, rows.label),
        )
        for key, rows in monthly_groups
    ]
    result = interrupted(streams.stream_auc_monitor, tables.path)
    assert_same_rows(result.collect(), expected, absolute=0.002)


def test_uncommitted_input_batch_is_not_read(
    spark, awkward, tmp_path, cut_before_marker
):
    cut_before_marker("inbox/batch-1")
    with pytest.raises(SimulatedFailure):
        streams.stream_records_zip(spark, awkward.path, folder=str(tmp_path))
    result = streams.stream_records_zip(spark, awkward.path, folder=str(tmp_path))
    awkward.assert_states(result, records_sql.RECORDS)


def test_panel_merge_resumes_and_ignores_duplicates(
    spark, awkward, tmp_path, cut_before_marker
):
    cut_before_marker("batch-1")
    with pytest.raises(SimulatedFailure):
        timeseries.ts_panel_merge(spark, awkward.path, output=str(tmp_path))
    committed_files = sorted(tmp_path.glob("_deliveries/batch-0/*/*"))
    timeseries.ts_panel_merge(spark, awkward.path, output=str(tmp_path))
    assert (
        committed_files
        and sorted(tmp_path.glob("_deliveries/batch-0/*/*")) == committed_files
    )

    panel = merge.open_panel_table(spark, f"{tmp_path}/_deliveries")
    oldest_df = spark.read.parquet(f"{awkward.path}/readings.parquet").filter(
        "reading_id < 500"
    )
    merge.merge_delivery(panel, panel.next_number(), oldest_df)
    awkward.assert_states(
        panel.read().drop("month_start"), timeseries_sql.LATEST_READINGS
    )


def test_incremental_panel_merge_adds_readings_to_parquet_table(
    spark, awkward, tmp_path
):
    output = f"{tmp_path}/panel"
    timeseries.ts_panel_merge(
        spark, write_partial_snapshot(awkward, tmp_path), output=output
    )
    result = timeseries.ts_panel_merge(spark, awkward.path, output=output)
    for df in (result, spark.read.parquet(output).drop("month_start")):
        awkward.assert_states(df, timeseries_sql.LATEST_READINGS)
    published_files = sorted(tmp_path.glob("panel/month_start=*/*"))
    timeseries.ts_panel_merge(spark, awkward.path, output=output, deliveries=1)
    assert sorted(tmp_path.glob("panel/month_start=*/*")) == published_files


def test_restarted_stream_accepts_new_rows_and_rejects_deletions(
    spark, awkward, tmp_path
):
    run = partial(streams.stream_records_zip, spark, folder=f"{tmp_path}/stream")
    run(snapshot_dir := write_partial_snapshot(awkward, tmp_path))
    awkward.assert_states(run(awkward.path), records_sql.RECORDS)
    with pytest.raises(ValueError, match="changed or gone"):
        run(snapshot_dir)


def test_rejects_late_offer_that_would_change_earlier_decisions(
    spark, awkward_dir, tmp_path
):
    for name, condition in {"offers": "offer_id > 100", "portfolios": "true"}.items():
        df = read_table(spark, str(awkward_dir), name).filter(condition)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    run = partial(
        streams.stream_discount_first_come, spark, folder=f"{tmp_path}/s", deliveries=1
    )
    run(str(tmp_path))
    with pytest.raises(StreamingQueryException, match="after later ones were decided"):
        run(str(awkward_dir))


def test_document_upsert_orders_by_row_id_not_arrival(spark, awkward_dir, tmp_path):
    arrays_df, headers_df = (
        read_table(spark, str(awkward_dir), f"doc_{n}") for n in ("arrays", "headers")
    )
    job = partial(
        records.current_documents,
        headers=headers_df,
        key=HEADER_KEY,
        lists=LIST_NAMES,
        arrays=RECORD_FIELDS,
    )
    unordered_batches = [
        arrays_df.filter(f"row_id % 2 = {remainder}") for remainder in (1, 0)
    ]
    result = backfill(
        unordered_batches, STREAM_SCHEMAS["doc_arrays"], job, str(tmp_path)
    )
    Tables(awkward_dir).assert_states(result, streams_sql.RECEIVED_DOCUMENTS)


def test_auc_monitor_ignores_redelivered_scores(spark, awkward_dir, tmp_path):
    scores_df = read_table(spark, str(awkward_dir), "score_log")
    schema = STREAM_SCHEMAS["score_log"]
    first_result = backfill([scores_df], schema, monthly_auc, str(tmp_path)).collect()
    assert_same_rows(
        backfill([scores_df], schema, monthly_auc, str(tmp_path)).collect(),
        first_result,
    )


def test_single_key_lookup_reads_only_its_bucket(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), bucket_by="id", snapshot_every=2)
    for batch_id, size in enumerate([0, 500, 500, 500]):
        table.write(batch_id, spark.range(size))
    matched_df = table.rows_of(spark.range(7, 8), spread_by="id")
    assert matched_df.collect() == [(7,)] * 3
    bucket_dirs = {
        Path(file).parts[-3:-1] for file in matched_df.inputFiles() if "bucket=" in file
    }
    assert sorted(batch for batch, _ in bucket_dirs) == ["batch-3", "snapshot-2"]


def test_upsert_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), keys=["key"], snapshot_every=2)
    assert table.read() is None
    for batch_id in (0, 1, 2, 2, 3):
        table.write(
            batch_id,
            create_small_dataframe(
                spark, [(-1, batch_id), (batch_id, 0)], "key int, value int"
            ),
        )
    assert sorted(table.read().collect()) == [(-1, 3), (0, 0), (1, 0), (2, 0), (3, 0)]
    assert sorted(table.read(before=2).collect()) == [(-1, 1), (0, 0), (1, 0)]
    assert table.history().count() == 6


def test_rejects_invalid_schema_before_stream_starts(spark, tmp_path):
    stream_df = read_inbox(spark, str(tmp_path), "row_id long, code array<int>")
    with pytest.raises(ValueError, match="array of strings"):
        records.zipped_records(stream_df, str(tmp_path), ["code"], ["row_id"])


def test_deduplicates_across_batches(spark, tmp_path):
    schema = "id long, value double"
    batches = [[(1, 0.5), (1, 0.5), (2, None)], [(2, None), (3, 1.5)], [(1, 0.5)]]
    result = backfill(
        [create_small_dataframe(spark, rows, schema) for rows in batches],
        schema,
        lambda df, folder: create_append_job(deduplicate_by_id(df, "id"), folder),
        str(tmp_path),
    )
    assert sorted(result.collect()) == [(1, 0.5), (2, None), (3, 1.5)]


def test_invalid_judgment_deletes_weights_only_if_newer(spark, tmp_path):
    schema = STREAM_SCHEMAS["judgments"]
    job = partial(
        ahp.current_leaf_weights, hierarchy=Hierarchy.from_paths(["r/a", "r/b"])
    )

    def make_batch(*judgments: tuple):
        rows = [
            (judgment_id, buyer, "r", "a", "b", ratio, None)
            for judgment_id, buyer, ratio in judgments
        ]
        return create_small_dataframe(spark, rows, schema)

    first_batch = make_batch((5, 1, 3.0), (6, 2, 1.0))
    second_batch = make_batch((4, 1, None), (7, 2, 0.0))
    assert backfill([first_batch], schema, job, str(tmp_path)).count() == 4
    result = backfill([first_batch, second_batch], schema, job, str(tmp_path))
    assert sorted(result.collect()) == [(1, "r", "a", 0.75), (1, "r", "b", 0.25)]
