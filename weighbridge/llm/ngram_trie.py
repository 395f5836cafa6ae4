"""One shard of an n-gram model: an Elias-Fano encoded trie of word ids in a memory-mappable file.

Level ``k`` has one node per k-gram, in lexicographic order. Monotonic pointers map each context to
the range of its successors in the next level. A successor is stored as its word id plus the last
value before that range, which keeps the whole level sorted so that a single search finds it. From
level 2 on, a node has one byte for its discounted probability and one for its backoff weight.

N-grams are passed as a matrix with one row per position, padded with ``NO_WORD`` after end of text.
"""

import uuid
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from weighbridge.llm import arrays, elias_fano
from weighbridge.llm.elias_fano import Decoded, EliasFano

NO_WORD = 0

_LOOKUP_BATCH_SIZE = 1 << 14
# Decoding this many values of a level is faster than one search in its encoded form.
_VALUES_PER_SEARCH = 4

# Codes quantise sqrt(-log10(p)), so precision is highest for weights near 1, which occur in every
# product.
_CODES_PER_ROOT = 63.5
CODE_OF_ONE, CODE_OF_ZERO = 0, 255
PROBABILITY_CODEBOOK = np.append(
    10 ** -((np.arange(CODE_OF_ZERO) / _CODES_PER_ROOT) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to one-byte codes that index ``PROBABILITY_CODEBOOK``."""
    codes = np.rint(np.sqrt(np.abs(np.log10(probabilities))) * _CODES_PER_ROOT)
    return np.minimum(codes, CODE_OF_ZERO - 1).astype(np.uint8)


def write(
    path: str,
    ngrams: np.ndarray,
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
) -> None:
    """Write a trie of sorted, distinct n-grams, smoothed with absolute discounting.

    N-grams that share their first two words must all be in the same shard. Those that share only
    the first word can span shards, so that word's corpus-wide count is passed in.
    """
    sections = [
        section.tobytes()
        for section in _build_levels(ngrams, counts, first_word_counts, discount)
    ]
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    # Every task attempt writes the same bytes, and the file only becomes visible once complete.
    temp_path = f"{fs_path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        file.write(np.array([len(sections), *map(len, sections)], "<i8"))
        for section in sections:
            file.write(section + bytes(-len(section) % 8))
    file_system.move(temp_path, fs_path)


class Trie:
    """A saved trie, memory-mapped on a local or mounted filesystem and read in full otherwise."""

    def __init__(self, path: str, order: int) -> None:
        file_system, fs_path = _resolve_filesystem(path)
        with file_system.open_input_file(fs_path) as file:
            sections = _read_sections(file.read_buffer())
        self.levels = []
        for _ in range(order):
            pointers, successors = (
                EliasFano.read(*islice(sections, 4)) for _ in range(2)
            )
            self.levels.append((pointers, successors, *islice(sections, 2)))

    def codes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a row of probability codes and a row of backoff codes per prefix length from 2 up.

        The full n-gram has no backoff row. A prefix missing from the trie has probability 0 and
        backoff weight 1.
        """
        # Sorting lets n-grams share the traversal of common prefixes and read levels sequentially.
        sort_indices = arrays.argsort_rows(*ngrams)
        codes = np.empty((2 * len(ngrams) - 3, len(sort_indices)), np.uint8)
        decode_threshold = _VALUES_PER_SEARCH * len(sort_indices)
        levels = [
            (
                *[
                    seq.decoded if seq.size <= decode_threshold else seq
                    for seq in level[:2]
                ],
                *level[2:],
            )
            for level in self.levels
        ]
        for start in range(0, len(sort_indices), _LOOKUP_BATCH_SIZE):
            batch_indices = sort_indices[start : start + _LOOKUP_BATCH_SIZE]
            codes[:, batch_indices] = self._walk(
                levels, ngrams.take(batch_indices, axis=1)
            )
        return codes

    @staticmethod
    def _walk(levels: list[tuple], ngrams: np.ndarray) -> np.ndarray:
        rows = []
        matched = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for words, (pointers, successors, *code_arrays) in zip(
            ngrams, levels, strict=True
        ):
            is_run_start = arrays.run_start_mask(nodes, words[matched])
            children = _find_children(
                pointers, successors, nodes[is_run_start], words[matched[is_run_start]]
            )
            nodes = children[np.cumsum(is_run_start) - 1]
            matched = matched[nodes >= 0]
            nodes = nodes[nodes >= 0]
            for codes, default in zip(
                code_arrays, (CODE_OF_ZERO, CODE_OF_ONE), strict=True
            ):
                rows.append(np.full(len(words), default, np.uint8))
                if len(codes):
                    rows[-1][matched] = codes[nodes]
        return np.array(rows[2:-1])


def _find_children(
    pointers: EliasFano | Decoded,
    successors: EliasFano | Decoded,
    contexts: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Return the child node for each (context, word) pair, or -1 if there is none."""
    is_run_start = arrays.run_start_mask(contexts)
    starts = pointers.at(contexts[is_run_start])
    ends = pointers.at(contexts[is_run_start] + 1)
    run_ids = np.cumsum(is_run_start) - 1
    # The sequence has a leading 0, so node i is at index i + 1 and a range's base is at its start.
    targets = successors.at(starts)[run_ids] + words
    positions, is_match = successors.successors(
        targets, starts[run_ids] + 1, ends[run_ids] + 1
    )
    return np.where(is_match, positions - 1, -1)


def _build_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
) -> Iterator[np.ndarray]:
    """Yield each level's incoming pointers, successors, probability codes and backoff codes."""
    cumulative_counts = arrays.lengths_to_offsets(counts)
    empty = np.zeros(0, np.uint8)
    # A node is identified by the index of the first n-gram in its subtree.
    node_starts = [np.zeros(1, np.int64)]
    node_counts = [empty]
    for depth, words in enumerate(ngrams, 1):
        offsets = arrays.run_offsets(*ngrams[:depth])
        is_word = words[offsets[:-1]] != NO_WORD
        node_starts.append(offsets[:-1][is_word])
        node_counts.append(np.diff(cumulative_counts[offsets])[is_word])
    node_counts[1] = first_word_counts[node_starts[1]]
    pointers = [
        np.append(np.searchsorted(children, parents), len(children))
        for parents, children in pairwise(node_starts)
    ]

    for depth, (words, level_pointers) in enumerate(
        zip(ngrams, pointers, strict=True), 1
    ):
        word_ids = words[node_starts[depth]]
        fan_out = np.diff(level_pointers)
        last_ids = np.where(fan_out, np.append(0, word_ids)[level_pointers[1:]], 0)
        bases = np.repeat(arrays.lengths_to_offsets(last_ids)[:-1], fan_out)
        yield from elias_fano.encode(level_pointers)
        yield from elias_fano.encode(np.append(0, bases + word_ids))
        if depth == 1:
            yield from (empty, empty)
            continue
        yield quantise(
            (node_counts[depth] - discount) / np.repeat(node_counts[depth - 1], fan_out)
        )
        if depth == len(ngrams):
            yield empty
        else:
            yield quantise(
                discount * np.maximum(np.diff(pointers[depth]), 1) / node_counts[depth]
            )


def _read_sections(buffer: pa.Buffer) -> Iterator[np.ndarray]:
    (n_sections,) = np.frombuffer(buffer, "<i8", 1)
    offset = 8 * (n_sections + 1)
    for size in np.frombuffer(buffer, "<i8", n_sections, 8):
        yield np.frombuffer(buffer, np.uint8, size, offset)
        offset += size + -size % 8


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
