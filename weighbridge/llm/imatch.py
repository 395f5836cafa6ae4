"""I-Match fingerprints, implemented with built-in DataFrame functions only.

The lexicon holds the terms that are neither common nor rare in the corpus. A text's first
signature is a hash of its sorted, distinct lexicon terms, so word order, repeats, stop words and
typos don't change it. Each additional signature hashes only the terms in a random subset of the
lexicon, and is unaffected by edits to other terms. The subsets range from most of the lexicon to a
tiny fraction, so the fraction of matching signatures decreases gradually as two texts diverge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.llm.texts import text_or_empty
from weighbridge.operators.lookup import lookup
from weighbridge.sources.workspace import checkpoint_dataframe

# Fraction of the lexicon sampled into each subset; it halves every five subsets.
SUBSET_FRACTIONS = tuple(0.5 ** (i / 5) for i in range(1, 49))

# Literals slow down planning and are copied into every task, so cap the terms inlined in the plan.
MAX_LISTED_TERMS = 32_768


def terms(text: Column) -> Column:
    """Return the hashes of a text's distinct terms, which are lowercased alphanumeric tokens."""
    tokens = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(tokens, lambda token: F.xxhash64(token)))


def build_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 9.0
) -> DataFrame:
    """Return each ``term`` whose IDF over all rows is between ``min_idf`` and ``max_idf``.

    IDF is ``ln(rows / count)``, where ``count`` is the term's document frequency. ``max_idf``
    limits the lexicon size to ``e ** max_idf`` times the mean number of terms per text.
    """
    n_rows = docs.count()
    frequencies = (
        docs.select(F.explode(terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    in_idf_range = F.col("count").between(
        n_rows * math.exp(-max_idf), n_rows * math.exp(-min_idf)
    )
    return checkpoint_dataframe(frequencies.filter(in_idf_range))


def signatures(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 5,
) -> DataFrame:
    """Replace ``text`` with ``signatures``: one for the full lexicon, then one per subset.

    A subset's signature is null if the text has no terms in it. No column other than ``text``
    affects the signatures. A text with fewer than ``min_terms`` lexicon terms falls back to all its
    terms, so that such texts don't all collide. Null, empty and other texts without terms do match
    each other.

    Rows are deduplicated on their text and ``keys``, which may be null. There is no shuffle if
    ``docs`` is partitioned by a subset of ``keys`` and the lexicon can be broadcast.
    """
    columns = docs.drop("text", "signatures").columns
    non_key_cols = [named(name) for name in columns if name not in keys]
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    terms_df = docs.select(
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *[named(key).alias(name) for key, name in zip(keys, key_aliases, strict=True)],
        F.struct(*non_key_cols).alias("row"),
        terms(text_or_empty()).alias("terms"),
    )
    # Every term matched by the join is a row that must be sorted to regroup its document. The most
    # frequent terms account for most matches, so match those in the array without exploding them.
    terms_df = terms_df.withColumn("common", _filter_to_top_terms("terms", lexicon))
    fallback_terms = F.when(F.size("common") < min_terms, F.col("terms"))
    doc = F.struct("row", "common", fallback_terms.alias("terms"))
    # arrays_zip pads with nulls, so only a text's first exploded row carries the document struct.
    remaining_terms = F.array_except("terms", "common")
    zipped = F.arrays_zip(remaining_terms.alias("term"), F.array(doc).alias("doc"))
    joined_df = lookup(
        terms_df.select("text_hash", *key_aliases, F.inline(zipped)),
        lexicon.select("term", F.col("term").alias("kept")),
        ["term"],
        "text_hash",
        "left",
    )
    grouped_df = (
        joined_df.filter("kept IS NOT NULL OR doc IS NOT NULL")
        .groupBy("text_hash", *key_aliases)
        .agg(
            F.first("doc", ignorenulls=True).alias("doc"),
            F.collect_set("kept").alias("kept"),
        )
        .withColumn("kept", F.concat("doc.common", "kept"))
    )
    terms_to_hash = F.when(F.size("kept") >= min_terms, F.col("kept")).otherwise(
        F.col("doc.terms")
    )
    result_df = grouped_df.withColumn("terms", F.sort_array(terms_to_hash)).select(
        *[F.col(name).alias(key) for key, name in zip(keys, key_aliases, strict=True)],
        "doc.row.*",
        _hash_subsets(F.col("terms"), fractions).alias("signatures"),
    )
    return result_df.select(*map(named, columns), "signatures")


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are null."""
    n_equal = F.size(
        F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda equal: equal)
    )
    return n_equal / F.size(
        F.array_compact(F.zip_with(left, right, lambda a, b: F.coalesce(a, b)))
    )


def format_signatures(signatures: Column) -> Column:
    """Format the signatures as hyphen-separated hex, with nulls as empty strings."""
    return F.lower(F.array_join(F.transform(signatures, lambda s: F.hex(s)), "-", ""))


def _filter_to_top_terms(name: str, lexicon: DataFrame) -> Column:
    """Filter the array column ``name`` to the lexicon's ``MAX_LISTED_TERMS`` most frequent terms."""
    sort_cols = [F.desc("count")] if "count" in lexicon.columns else []
    top_terms_df = lexicon.orderBy(*sort_cols, "term").limit(MAX_LISTED_TERMS)
    (top_terms,) = top_terms_df.agg(F.collect_list("term")).first()
    return F.expr(
        f"filter({name}, term -> term IN ({', '.join(map(str, top_terms)) or 'NULL'}))"
    )


def _hash_subsets(sorted_terms: Column, fractions: Sequence[float]) -> Column:
    def sample_terms(seed: int, fraction: float) -> Column:
        max_hash = int(fraction * 2**64) - 2**63 - 1
        return F.filter(
            sorted_terms, lambda term: F.xxhash64(term, F.lit(seed)) <= max_hash
        )

    subsets = F.array(
        *[sample_terms(seed, fraction) for seed, fraction in enumerate(fractions)]
    )
    hashes = F.transform(
        subsets, lambda subset: F.when(F.size(subset) > 0, F.xxhash64(subset))
    )
    return F.array_prepend(hashes, F.xxhash64(sorted_terms))
