"""Turn a raw corpus into training batches: filter, deduplicate, redact and pack it.

Each stage reads the previous stage's output. All but the last preserve the input columns. Every
stage's output is written to Parquet, so losing an executor never recomputes an earlier stage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.llm import credentials, packing, quality, simhash, substrings
from weighbridge.llm.jobs import in_fold
from weighbridge.sources.tables import read_table
from weighbridge.sources.workspace import new_folder

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    The held-out fold (a quarter of the labels) is excluded from training. Null and empty texts are
    treated as typical high-quality documents.
    """
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, of=4))
    return quality.filter_by_score(docs, quality.train(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash group.

    Exact duplicates collapse to a single row, as do documents with no words.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, dropping documents that this empties."""
    nested_df = docs.select(
        "doc_id", "text", F.struct(*map(named, docs.drop("text").columns))
    )
    deduped_df = substrings.remove_duplicate_substrings(
        nested_df.toDF("doc_id", "text", "row"), window=13
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        "row.*", "text"
    )
    return _recompute_n_chars(filtered_df.select(*map(named, docs.columns)))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask keys, tokens and passwords. No rows are dropped, and null texts remain null."""
    return _recompute_n_chars(
        credentials.redact(docs, credentials.get_frequent_words(docs))
    )


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Chunk texts into sequences and batch them by length.

    A text with no words yields one empty sequence.
    """
    return packing.batch_by_length(packing.chunk_texts(docs))


PIPELINE_STAGES = [
    ("quality_filter", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_redaction", redact_secrets),
    ("packing", pack_batches),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing to the new directory ``output``."""
    output = output or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
        log.info("%s left %d rows", name, docs.count())
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
