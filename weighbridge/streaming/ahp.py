"""Compute criterion weights from a stream of judgments and their revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.operators.ahp import judgments, weights
from weighbridge.operators.ahp.hierarchy import Hierarchy
from weighbridge.operators.ahp.judgments import ANSWER_KEYS, PROFILE, VERSION
from weighbridge.sources.batch_table import UpsertTable
from weighbridge.sources.workspace import checkpoint_dataframe
from weighbridge.streaming.job import StreamJob, create_foreach_batch_job


def current_leaf_weights(
    log: DataFrame, folder: str, hierarchy: Hierarchy
) -> StreamJob:
    """Incrementally update each profile's leaf weights. Judgments may arrive out of order.

    The table stores all of a profile's weights in one row. Upserting that row covers inserts,
    updates and deletes of weights, so a tree invalidated by a newer answer is removed.
    """
    spark = log.sparkSession
    answers = UpsertTable(
        spark, f"{folder}/answers", ANSWER_KEYS, VERSION, bucket_by=PROFILE
    )
    table = UpsertTable(spark, f"{folder}/table", keys=(PROFILE,))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        answers.write(batch_id, judgments.get_latest_answers(batch, hierarchy))
        affected_keys = checkpoint_dataframe(batch.select(PROFILE).distinct())
        stored_answers = answers.rows_of(affected_keys, spread_by=VERSION)
        profile_weights = (
            weights.compute_leaf_weights(
                judgments.build_judgment_sets(stored_answers, hierarchy), hierarchy
            )
            .groupBy(PROFILE)
            .agg(
                F.collect_list(F.struct("tree", "criterion", "weight")).alias("weights")
            )
        )
        table.write(batch_id, affected_keys.join(profile_weights, PROFILE, "left"))

    return create_foreach_batch_job(
        log,
        folder,
        process_batch,
        lambda: table.read().select(PROFILE, F.inline("weights")),
    )
