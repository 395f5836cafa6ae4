"""Build JSON documents that nest named lists of records under a header.

Records are serialised to JSON before the shuffle, as *fragments*: rows with a key, ``list_name``,
``sequence``, ``n_records`` and ``text``. Building a document then only concatenates strings.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weighbridge.functions.columns import named, sum_where
from weighbridge.operators.ranges import RANGE, split_ranges
from weighbridge.operators.records import zip_arrays
from weighbridge.operators.running import total, with_running_measures

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def build_fragments(
    df: DataFrame,
    keys: Sequence[str],
    list_name: Column,
    sequence: Column,
    records: Column,
) -> DataFrame:
    """Serialise each row's ``records``, an array of structs, into one JSON fragment.

    ``sequence`` determines the order of the fragments within a list.
    """
    return df.select(
        *keys,
        list_name.alias("list_name"),
        sequence.alias("sequence"),
        F.coalesce(F.array_size(records), F.lit(0)).cast("long").alias("n_records"),
        F.btrim(F.to_json(records, _KEEP_NULLS_OPTIONS), F.lit("[]")).alias("text"),
    )


def build_array_fragments(
    df: DataFrame,
    key: str,
    arrays: Sequence[str],
    list_name_col: str = "list_name",
    sequence_col: str = "row_id",
) -> DataFrame:
    """Build fragments from parallel array columns, which must be arrays of strings."""
    return build_fragments(
        df, [key], F.col(list_name_col), F.col(sequence_col), zip_arrays(df, arrays)
    )


def nest_documents(
    headers: DataFrame,
    fragments: DataFrame,
    key: str,
    lists: Sequence[str],
    counts: bool = False,
) -> DataFrame:
    """Return one row per header, with columns ``key``, ``n_records`` and ``document``.

    A document contains the header's columns, followed by the named ``lists`` built from
    ``fragments``. A list replaces a header column of the same name. If ``counts`` is true,
    ``n_records`` is replaced by one ``n_<name>`` column per list.
    """
    aggregated = aggregate_lists(fragments, key, lists, wanted=headers.select(key))
    rendered = render_documents(
        headers.join(aggregated, key, "left"), headers.columns, lists
    )
    sizes = [
        F.coalesce(F.col("_sizes")[i], F.lit(0)).alias(f"n_{n}")
        for i, n in enumerate(lists)
    ]
    return rendered.select(key, *(sizes if counts else ["n_records"]), "document")


def nest_tables(
    headers: DataFrame,
    lists: Mapping[str, DataFrame],
    key: str,
    sequence_col: str = "row_id",
    counts: bool = False,
) -> DataFrame:
    """Like ``nest_documents``, but read each list from its own table, ordered by ``sequence_col``.

    All columns except ``key`` and ``sequence_col`` become record fields. If they are all arrays,
    they are zipped; otherwise each row is one record. The type of ``sequence_col`` may differ
    between tables.
    """

    def build_table_fragments(name: str, df: DataFrame) -> DataFrame:
        record_schema = df.drop(key, sequence_col).schema
        if all(isinstance(field.dataType, ArrayType) for field in record_schema):
            records = zip_arrays(df, record_schema.names)
        else:
            records = F.array(F.struct(*map(named, record_schema.names)))
        return build_fragments(
            df, [key], F.lit(name), F.struct(named(sequence_col).alias(name)), records
        )

    fragments = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        starmap(build_table_fragments, lists.items()),
    )
    return nest_documents(headers, fragments, key, list(lists), counts)


def nest_pages(
    headers: DataFrame,
    df: DataFrame,
    key: str,
    lists: Sequence[str],
    arrays: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Like ``nest_documents``, but paginate into numbered pages of at most ``page_size`` records.

    ``df`` contains parallel arrays, a ``list_name`` and a ``row_id``. Every page repeats the
    header, and concatenating the pages' lists gives those of the full document. No task holds more
    than a page of any header, so this supports any number of records per header.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one record.")
    df = df.filter(F.col(key).isNotNull() & F.col("list_name").isin(*lists))
    df = df.select(key, "list_name", "row_id", zip_arrays(df, arrays).alias("records"))
    n_records = F.coalesce(F.array_size("records"), F.lit(0))

    order = [F.array_position(F.lit(list(lists)), F.col("list_name")), "row_id"]
    with_offsets = with_running_measures(
        df, split_ranges(df, [key], order), {"end": total(n_records)}
    )
    start = F.col("end") - n_records
    page = F.col("page")
    page_numbers = F.sequence(
        F.floor(start / page_size) + 1, F.ceil(F.col("end") / page_size)
    )
    slice_offset = F.greatest((page - 1) * page_size - start, F.lit(0))
    page_records = F.slice(
        "records", slice_offset + 1, page * page_size - start - slice_offset
    )
    exploded = with_offsets.filter(n_records > 0).withColumn(
        "page", F.explode(page_numbers)
    )
    fragments = build_fragments(
        exploded, [key, "page"], F.col("list_name"), F.col("row_id"), page_records
    )

    page_counts = df.groupBy(key).agg(
        F.ceil(F.sum(n_records) / page_size).alias("n_pages")
    )
    pages = (
        headers.join(page_counts, key, "left")
        .withColumn("n_pages", F.greatest("n_pages", F.lit(1)))
        .withColumn("page", F.explode(F.sequence(F.lit(1), "n_pages")))
        .join(_concat_fragments(fragments, [key, "page"], lists), [key, "page"], "left")
    )
    rendered = render_documents(pages, [*headers.columns, "page", "n_pages"], lists)
    return rendered.select(key, "page", "n_pages", "n_records", "document")


def aggregate_lists(
    fragments: DataFrame,
    key: str,
    lists: Sequence[str],
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with the JSON text of its ``lists``, for ``render_documents``.

    A document is a single value, so its text must end up in one task. The fragments of a skewed
    key are first sorted and concatenated across many tasks, or skipped if ``wanted`` is given and
    does not contain the key. For documents too large for a single value, see ``nest_pages``.
    """
    fragments = fragments.filter(
        F.col(key).isNotNull() & F.col("list_name").isin(*lists)
    )
    ranges = split_ranges(fragments, [key], ["sequence"])
    fragments = fragments.filter(F.col("n_records") > 0)
    if ranges.n_cuts:
        skewed = fragments.filter(ranges.is_split)
        if wanted is not None:
            # Safe to broadcast: there are no more split keys than range boundaries.
            skewed = skewed.join(
                F.broadcast(wanted.filter(ranges.is_split)), key, "left_semi"
            )
        by_range = ranges.number(skewed).groupBy(key, "list_name", RANGE)
        pre_aggregated = by_range.agg(
            F.min("sequence").alias("sequence"),
            F.sum("n_records").alias("n_records"),
            _concat_in_sequence(F.lit(True)).alias("text"),
        )
        fragments = fragments.filter(~ranges.is_split).unionByName(
            pre_aggregated.drop(RANGE)
        )
    return _concat_fragments(fragments, [key], lists)


def render_documents(
    df: DataFrame, attributes: Sequence[str], lists: Sequence[str]
) -> DataFrame:
    """Add ``document`` and ``n_records`` to rows with header attributes and aggregated lists."""
    scalars = [named(name) for name in attributes if name not in lists]
    header_json = F.to_json(F.struct(*scalars), _KEEP_NULLS_OPTIONS)
    members = (
        [header_json.substr(F.lit(2), F.length(header_json) - 2)] if scalars else []
    )
    for index, name in enumerate(lists):
        prefix = F.lit(json.dumps(name, ensure_ascii=False) + ":[")
        members.append(F.concat_ws("", prefix, F.col("_lists")[index], F.lit("]")))
    return df.withColumns(
        {
            "document": F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}")),
            "n_records": F.coalesce("_n_records", F.lit(0)),
        }
    )


def unnest_documents(
    documents: DataFrame, key: str, lists: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Convert parsed documents back to parallel arrays, with one row per document and list."""

    def to_parallel_arrays(name: str) -> Column:
        arrays = [named(name)[field].alias(field) for field in fields]
        return F.struct(F.lit(name).alias("list_name"), *arrays)

    return documents.select(key, F.inline(F.array(*map(to_parallel_arrays, lists))))


def _concat_fragments(
    fragments: DataFrame, keys: Sequence[str], lists: Sequence[str]
) -> DataFrame:
    texts = [_concat_in_sequence(F.col("list_name") == name) for name in lists]
    sizes = [sum_where(F.col("list_name") == name, "n_records") for name in lists]
    return fragments.groupBy(*keys).agg(
        F.sum("n_records").alias("_n_records"),
        F.array(*sizes).alias("_sizes"),
        F.array(*texts).alias("_lists"),
    )


def _concat_in_sequence(condition: Column) -> Column:
    sorted_fragments = F.sort_array(
        F.collect_list(F.when(condition, F.struct("sequence", "text")))
    )
    return F.array_join(sorted_fragments["text"], ",")
