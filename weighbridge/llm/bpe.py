"""Byte-pair encoding and decoding with a pretrained tokenizer file, in batched merge rounds.

Each task splits its texts at spaces and deduplicates the resulting segments. The tokenizer's
normalizer and pre-tokenizer turn those into words. The symbols of all words are stored in one flat
array, and every round merges the lowest-ranked pair of each word, found by binary search over the
sorted pair keys. There is no shuffle, and only the vocabulary is broadcast.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.llm import arrays
from weighbridge.llm.texts import map_texts, text_or_empty

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer with its vocabulary stored as arrays.

    ``symbols[is_last, code point]`` is the token id of a single character. ``pair_keys`` is sorted
    and ends in a sentinel, ``pair_ranks`` holds the merge rank of each key, and ``merged[rank]`` is
    the token id that the merge produces.
    """

    normalizer: tokenizers.normalizers.Normalizer
    pre_tokenizer: tokenizers.pre_tokenizers.PreTokenizer
    special_ids: dict[str, int]
    symbols: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Read a ``tokenizer.json``; by default ``DEFAULT_FILE`` in the folder ``TOKENIZER_DIR``.

        Its words must not reach across a space that follows them. Truncation, padding and
        post-processing are ignored. Any other option that isn't supported is a ``ValueError``.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        spec = json.loads(file.read_text(encoding="utf-8"))
        _check_supported(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        hf_tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )
        char_to_byte = _byte_alphabet()
        symbols = np.zeros((2, ord(max(char_to_byte)) + 1), np.int32)
        for is_last, suffix in enumerate(["", model.get("end_of_word_suffix") or ""]):
            symbols[is_last, list(map(ord, char_to_byte))] = [
                vocab[c + suffix] for c in char_to_byte
            ]

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [[vocab[a], vocab[b], vocab[a + b]] for a, b in pairs]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        _check_merge_order(left, right, merged, max(vocab.values()) + 1)
        keys = _pack_pair_keys(left, right)
        ranks = np.argsort(keys)

        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_ids).items()
        }

        def to_bytes(token: str) -> bytes:
            is_byte_level = spec["decoder"] and char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        return cls(
            normalizer=hf_tokenizer.normalizer or tokenizers.normalizers.Sequence([]),
            pre_tokenizer=hf_tokenizer.pre_tokenizer,
            special_ids=special_ids,
            symbols=symbols,
            pair_keys=np.append(keys[ranks], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            merged=merged.copy(),
            spellings=pa.array(token_bytes, pa.large_binary()),
            separator=b"" if spec["decoder"] else b" ",
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = arrays.flatten_binary_array(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            spaces[~np.isin(data[spaces + 1], list(_WHITESPACE_LEAD_BYTES))]
        ] = True
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = arrays.to_binary_array(data, segment_offsets).dictionary_encode()
        distinct = segments.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        tokens = self._encode_pieces(distinct).take(segments.indices)
        offsets = tokens.offsets.take(np.searchsorted(segment_offsets, text_offsets))
        return pa.ListArray.from_arrays(offsets, tokens.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = arrays.numbers(token_ids.flatten().fill_null(-1))
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        lengths = arrays.numbers(pc.list_value_length(token_ids).fill_null(0))
        valid_offsets = arrays.lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[arrays.lengths_to_offsets(lengths)]
        texts = arrays.join_runs(
            tokens.drop_null(), offsets, self.separator
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_pieces(self, segments: np.ndarray) -> pa.ListArray:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        split_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        normalize = self.normalizer.normalize_str
        pre_tokenize = self.pre_tokenizer.pre_tokenize_str
        words, segment_offsets, specials = [], [0], {}
        for segment in segments:
            for part in split_specials(segment):
                if part in self.special_ids:
                    # Add a one-symbol placeholder word; the special token's id replaces it below.
                    specials[len(words)] = self.special_ids[part]
                    words.append("!")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            segment_offsets.append(len(words))

        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        word_offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = self.symbols[0, code_points]
        symbols[word_offsets[1:] - 1] = self.symbols[
            1, code_points[word_offsets[1:] - 1]
        ]
        symbols[word_offsets[list(specials)]] = list(specials.values())
        positions, tokens = self._merge(symbols, word_offsets)
        offsets = np.searchsorted(positions, word_offsets[segment_offsets])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges until none remain, and return each token's start position and id."""
        result = symbols.copy()
        positions = np.arange(len(symbols))
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        ranks = self._ranks(symbols, is_last, positions)
        while len(symbols):
            offsets = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            left_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaa", so merge every other pair, from the left.
            run_offsets = arrays.run_offsets(left_idx - np.arange(len(left_idx)))
            left_idx = left_idx[arrays.spans(0, np.diff(run_offsets)) % 2 == 0]

            result[positions[left_idx]] = symbols[left_idx] = self.merged[
                ranks[left_idx]
            ]
            result[positions[left_idx + 1]] = -1
            is_last[left_idx], is_active[left_idx + 1], ranks[left_idx] = (
                is_last[left_idx + 1],
                False,
                -1,
            )
            active_idx = np.flatnonzero(is_active)
            symbols, positions, is_last, ranks = (
                a[active_idx] for a in (symbols, positions, is_last, ranks)
            )
            merged_idx = np.flatnonzero(ranks == -1)
            for stale_idx in (merged_idx, merged_idx - 1):
                ranks[stale_idx] = self._ranks(symbols, is_last, stale_idx)
        return np.flatnonzero(result >= 0), result[result >= 0]

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        keys = _pack_pair_keys(
            symbols[left_idx], symbols.take(left_idx + 1, mode="clip")
        )
        key_idx = np.searchsorted(self.pair_keys, keys)
        is_mergeable = (self.pair_keys[key_idx] == keys) & ~is_last[left_idx]
        return np.where(is_mergeable, self.pair_ranks[key_idx], _NO_MERGE)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, the token ids of each full text. Null or empty text gives an empty list.

    Special tokens that appear in the text map to their ids, but none are inserted. Invalid UTF-8
    bytes are treated as U+FFFD. Each row is encoded independently, regardless of its other columns.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer)
    text = F.make_valid_utf8(text_or_empty())
    return docs.withColumn(
        "token_ids", map_texts(lambda: get_tokenizer().encode, "array<int>", text)
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids_col``, including special tokens.

    Null and unknown ids are skipped, and a null list gives an empty string. If the tokenizer file
    defines no decoder, the token strings are joined with spaces.
    """
    get_tokenizer = _broadcast_tokenizer(df.sparkSession, tokenizer)
    return df.withColumn(
        "decoded", map_texts(lambda: get_tokenizer().decode, "string", named(ids_col))
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, adding ``token_bytes`` and ``decoded``.

    ``token_bytes`` holds the ids as little-endian 32-bit integers, the format used by training
    token files.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = get_tokenizer().encode(texts)
        data = token_ids.values.to_numpy().astype("<u4").view(np.uint8)
        packed = arrays.to_binary_array(
            data, 4 * arrays.numbers(token_ids.offsets)
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed, get_tokenizer().decode(token_ids)], ["ids", "text"]
        )

    text = F.make_valid_utf8(text_or_empty())
    result_col = map_texts(
        lambda: encode_and_decode, "struct<ids: binary, text: string>", text
    )
    return docs.withColumn("decoded", result_col).withColumns(
        {"token_bytes": F.col("decoded.ids"), "decoded": F.col("decoded.text")}
    )


def _broadcast_tokenizer(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[], Tokenizer]:
    """Broadcast the tokenizer's fields, so executors can deserialise them without this package."""
    fields = spark.sparkContext.broadcast(vars(tokenizer))
    return lambda: Tokenizer(**fields.value)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Printable bytes other than space use their own code point; the rest are assigned from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        "an alphabet other than bytes": last_step.get("type") != "ByteLevel",
        "add_prefix_space": last_step.get("add_prefix_space"),
        "its decoder": spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
        **{option: model.get(option) for option in _UNSUPPORTED_OPTIONS},
        **{flag: any(token[flag] for token in spec["added_tokens"]) for flag in flags},
    }
    if unsupported := [name for name, is_used in checks.items() if is_used]:
        raise ValueError(
            f"The tokenizer can't be used because of {', '.join(unsupported)}."
        )


def _check_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int
) -> None:
    """Raise ``ValueError`` if a merge is listed before one that produces its inputs.

    Each round merges all occurrences of a pair at once, so no merge may enable an earlier one.
    """
    ranks = np.arange(len(merged))
    producer_rank = np.full(size, -1)
    np.maximum.at(producer_rank, merged, ranks)
    if (np.maximum(producer_rank[left], producer_rank[right]) >= ranks).any():
        raise ValueError("The tokenizer lists a merge before one that makes its parts.")
