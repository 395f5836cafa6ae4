"""Word tokenisation and helpers for processing a corpus in bounded-size chunks.

A word is a run of characters other than ASCII whitespace.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm import arrays
from weighbridge.session import IntSetting

# Bytes of text that a task holds in memory at once. Processing uses about 40 times as much memory.
BLOCK_BYTES = IntSetting("spark.weighbridge.llm.blockBytes", 4 << 20)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split a non-null text column into an array of words."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def estimate_num_blocks(docs: DataFrame) -> int:
    """Estimate the number of blocks needed for each to fit in memory and to keep all cores busy."""
    spark = docs.sparkSession
    row_bytes = F.octet_length(text_or_empty()) + F.lit(16).cast("long")
    min_blocks = (docs.agg(F.sum(row_bytes)).first()[0] or 1) / BLOCK_BYTES.read(spark)
    return math.ceil(
        max(min_blocks, min(16 * min_blocks, spark.sparkContext.defaultParallelism))
    )


def iter_text_slices(
    batches: Iterable[pa.Array], size: int = BLOCK_BYTES.default
) -> Iterator[pa.Array]:
    """Split batches of texts into slices that exceed ``size`` bytes by at most one text."""
    for texts in batches:
        for start, end in pairwise(slice_bounds(texts, size)):
            yield texts[start:end]


def slice_bounds(texts: pa.Array, size: int) -> list[int]:
    """Return the ``iter_text_slices`` boundaries for one batch of texts or token id lists."""
    if pa.types.is_list(texts.type):
        byte_sizes = 4 * arrays.numbers(pc.list_value_length(texts).fill_null(0))
    else:
        byte_sizes = arrays.numbers(pc.binary_length(texts).fill_null(0))
    offsets = arrays.lengths_to_offsets(byte_sizes)
    return arrays.run_offsets(offsets[:-1] // size).tolist()


def map_texts(
    fn_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    text: Column,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    Each task calls ``fn_factory`` once and applies the returned function to every slice.
    """

    @F.arrow_udf(result_type)
    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(fn_factory(), iter_text_slices(batches))

    return per_text(text)


class Words:
    """The words of a batch of texts, flattened and indexed consecutively.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``starts`` and
    ``text_bounds`` hold the byte offsets into ``data`` of each word and each text, respectively.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = arrays.flatten_binary_array(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.strings = arrays.to_binary_array(
            self.data[in_word], arrays.lengths_to_offsets(lengths)
        )

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given word spans, each joined with single spaces."""
        selected_words = self.strings.take(arrays.spans(start_indices, lengths))
        return arrays.join_runs(selected_words, arrays.lengths_to_offsets(lengths))
