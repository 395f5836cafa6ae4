"""Detect and redact secrets in text.

Three kinds are detected by pattern alone: ``assign``, a value of six or more characters assigned to
a name such as "password"; ``access``, a cloud access key id; and ``hex``, 24 or more hex digits.

The fourth kind, ``password``, is any value in a broader credential context: a quoted phrase, a
command line, a URL or a sentence. Most such values are placeholders or ordinary words, so they are
reported only if they would be hard to guess. Span offsets are in code points and end-exclusive.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm import arrays
from weighbridge.llm.guess_cost import COMMON_WORDS, MAX_WORD, MIN_WORD, guess_cost
from weighbridge.llm.texts import Words, map_texts, iter_text_slices

MIN_GUESS_COST = 8.0
REDACTION_MASK = "[REDACTED]"

_TOP_WORDS_TASKS = 16

# Maps each kind to (regex, minimum secret length). The last matched group captures the secret.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "password": (
        r"(?i:(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
        r"""|(?:api|access|auth|private|secret)[_-]?key)["']?(?: *(?::=|=>|[:=]) *| is +)"""
        r"|--(?:password|token) +|authorization: *(?:basic|bearer) +)"
        r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^ \t-\r"']*[^ \t-\r"'.,;]))"""
        r"|://[^ \t-\r:/@]*:([^ \t-\r/@]+)@",
        1,
    ),
}
_PLACEHOLDER_PATTERN = re.compile(r"\$[A-Z_]+|\$?\{.*\}|<.*>|\[.*\]|%.*%")
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, guess_cost: double, match_start: long>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_cost": pa.float64(),
        "match_start": pa.int64(),
    }
)

Span = tuple[str, int, int, float | None, int]


def with_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_cost: float = MIN_GUESS_COST
) -> DataFrame:
    """Add ``secrets``, an array of the detected secret spans, sorted by ``start``.

    Each span has a ``kind``, ``start``, ``end``, ``guess_cost`` and ``match_start``. ``start`` is
    the offset of the secret itself. ``match_start`` is the offset of the full regex match, which
    includes the name that the secret is assigned to or other context.

    ``words`` extends the attacker's dictionary, most frequent first. A ``password`` must take at
    least ``10 ** min_cost`` guesses, and is dropped if another kind has the same span. The other
    kinds are always reported and may overlap. Null or empty text has no secrets, text of any length
    is scanned in full, and invalid UTF-8 bytes are treated as U+FFFD.
    """
    scanner = _SecretScanner(words, min_cost)
    text = F.make_valid_utf8("text")
    return docs.withColumn(
        "secrets", map_texts(lambda: scanner.spans, _SPANS_SCHEMA, text)
    )


def redact(
    docs: DataFrame, words: Sequence[str] = (), min_cost: float = MIN_GUESS_COST
) -> DataFrame:
    """Replace the secrets that ``with_secrets`` detects with ``REDACTION_MASK``.

    Overlapping spans are replaced by a single mask. Null text stays null.
    """
    scanner = _SecretScanner(words, min_cost)
    text = F.make_valid_utf8("text")
    return docs.withColumn("text", map_texts(lambda: scanner.redacted, "string", text))


def get_frequent_words(
    docs: DataFrame, size: int = 30_000, min_count: int = 5
) -> list[str]:
    """Return the top ``size`` words made of ASCII letters, lowercased and most frequent first."""
    counts = docs.select("text").mapInArrow(_count_words, "word string, count long")
    totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
    # Each task emits its own top-k words, so the partition count must stay fixed.
    frequent = totals.filter(F.col("count") >= min_count).repartition(_TOP_WORDS_TASKS)
    ranked = frequent.select(F.struct(-F.col("count"), "word").alias("entry")).orderBy(
        "entry"
    )
    return (
        ranked.limit(size).agg(F.sort_array(F.collect_list("entry"))["word"]).first()[0]
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_slices(batch["text"] for batch in batches):
        words, counts = pc.value_counts(Words(pc.ascii_lower(texts)).strings).flatten()
        is_valid = pc.match_substring_regex(words, f"^[a-z]{{{MIN_WORD},{MAX_WORD}}}$")
        valid_words = words.filter(is_valid).cast(pa.string())
        yield pa.record_batch([valid_words, counts.filter(is_valid)], ["word", "count"])


class _SecretScanner:
    def __init__(self, words: Sequence[str], min_cost: float) -> None:
        unique_words = dict.fromkeys([*COMMON_WORDS, *words])
        self.ranks = {word: rank for rank, word in enumerate(unique_words, 1)}
        self.min_cost = min_cost

    def spans(self, texts: pa.Array) -> pa.Array:
        spans_by_row = self._scan(texts)
        span_lists = [spans_by_row.get(row, []) for row in range(len(texts))]
        return pa.array(span_lists, pa.list_(_SPAN_ARROW_TYPE))

    def redacted(self, texts: pa.Array) -> pa.Array:
        has_secrets = np.zeros(len(texts), bool)
        redacted_texts = []
        for row, spans in self._scan(texts).items():
            text, parts, cursor = texts[row].as_py(), [], 0
            for _, start, end, *_ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], REDACTION_MASK]
                cursor = max(cursor, end)
            has_secrets[row] = True
            redacted_texts.append("".join([*parts, text[cursor:]]))
        return pc.replace_with_mask(
            texts, has_secrets, pa.array(redacted_texts, texts.type)
        )

    def _scan(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return spans by row index for rows with secrets, prefiltering with Arrow's regex engine."""
        spans_by_row = defaultdict(list)
        seen_spans = set()
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            )
            for row in arrays.numbers(candidate_rows).tolist():
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    value, span = match[match.lastindex], match.span(match.lastindex)
                    if len(value) < min_length:
                        continue
                    if kind != "password":
                        cost = (
                            guess_cost(value, self.ranks) if kind == "assign" else None
                        )
                        spans_by_row[row].append((kind, *span, cost, match.start()))
                        seen_spans.add((row, span))
                    elif (
                        row,
                        span,
                    ) not in seen_spans and not _PLACEHOLDER_PATTERN.fullmatch(value):
                        if (cost := guess_cost(value, self.ranks)) >= self.min_cost:
                            spans_by_row[row].append((kind, *span, cost, match.start()))
        return {
            row: sorted(spans_by_row[row], key=lambda span: span[1])
            for row in sorted(spans_by_row)
        }
