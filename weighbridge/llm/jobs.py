"""Jobs that each run one operator over a full table in a data directory.

Some report large outputs, such as texts and token ids, as SHA-256 digests, so that two runs can be
compared without storing either. The underlying operators return the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm import (
    bpe,
    credentials,
    imatch,
    language_model,
    packing,
    quality,
    search,
    sharding,
    simhash,
    substrings,
)
from weighbridge.llm.texts import text_or_empty, split_words
from weighbridge.sources.tables import read_table


def substring_dedup(
    spark: SparkSession, data_dir: str, *, window: int = 13
) -> DataFrame:
    """Count the words in each document that duplicate a passage from an earlier document."""
    deduplicated = substrings.remove_duplicate_substrings(
        _read_texts(spark, data_dir), window
    )
    kept_text = F.array_join(split_words(text_or_empty()), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode each document into BPE tokens and decode them back to text."""
    round_tripped = bpe.round_trip(
        _read_texts(spark, data_dir), bpe.Tokenizer.from_file(tokenizer_file)
    )
    return round_tripped.select(
        "doc_id",
        F.expr("length(token_bytes) DIV 4").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def length_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32_768,
) -> DataFrame:
    """Chunk documents into sequences and batch them by length to minimise padding."""
    sequences = packing.chunk_texts(_read_texts(spark, data_dir), max_length)
    return packing.batch_by_length(sequences, n_buckets, token_budget)


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = quality.DEFAULT_THRESHOLD
) -> DataFrame:
    """Train a quality classifier on three quarters of the labels and score every document."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(2, of=4)
    model = quality.train(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= threshold).cast("int")
    return quality.with_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_scan(
    spark: SparkSession, data_dir: str, *, min_cost: float = credentials.MIN_GUESS_COST
) -> DataFrame:
    """Count and locate the secrets in each document. The digest covers pattern-matched secrets.

    Their spans cover the full match, so an assignment's span starts at the variable name. Spans are
    sorted by start offset.
    """
    pattern_kinds = ("assign", "access", "hex")

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = F.when(kind.isin(*pattern_kinds), secret["match_start"]).otherwise(
            secret["start"]
        )
        kind_rank = F.array_position(F.lit([*pattern_kinds, "password"]), kind)
        return F.struct(
            start.alias("start"),
            kind_rank,
            kind.alias("kind"),
            secret["end"].alias("end"),
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.sort_array(F.transform(secrets, to_sortable_span))
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = _read_texts(spark, data_dir)
    return credentials.with_secrets(
        docs, credentials.get_frequent_words(docs), min_cost
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantise_to_sparse(F.col("embedding")).alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 3
) -> DataFrame:
    """Train an n-gram model on 80% of the documents and return n-gram and unigram scores for all."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(1, of=5)
    model = language_model.train(docs.filter(~held_out), order)
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def shard_placement(
    spark: SparkSession, data_dir: str, *, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards by id, and report their assignment after adding one shard.

    The added shard is in a new region, so documents never move between existing shards.
    """
    topology = sharding.build_uniform_topology(n_shards)
    expanded_topology = [
        *topology,
        sharding.Shard(topology[-1].region + 1, topology[-1].rack + 1, n_shards),
    ]
    doc_sizes = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_sizes, topology).select(
        *doc_sizes.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.place(F.col("doc_id"), expanded_topology)["shard"].alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicates(
        _read_texts(spark, data_dir), shingle, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def imatch_signatures(
    spark: SparkSession, data_dir: str, *, min_idf: float = 3.0, max_idf: float = 9.0
) -> DataFrame:
    """Compute each document's I-Match signatures using a lexicon built from the whole corpus."""
    docs = _read_texts(spark, data_dir)
    return imatch.signatures(docs, imatch.build_lexicon(docs, min_idf, max_idf))


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold`` out of ``of`` folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
