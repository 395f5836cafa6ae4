"""Estimate password strength from the minimum-cost segmentation into predictable patterns.

A cost is the base-10 logarithm of a number of guesses, so segment costs are additive.
"""

import math
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

# Common passwords and placeholders, most frequent first.
COMMON_WORDS = tuple(
    """password secret admin test example changeme default none null true false token key user
    your here pass root guest login welcome letmein hello master love iloveyou monkey dragon
    football baseball sunshine princess shadow summer winter spring autumn hunter trustno
    redacted hidden required optional missing invalid incorrect expired empty string""".split()
)

# Unshifted and shifted QWERTY rows, plus the alphabet as a single-row layout.
_KEYBOARD_LAYOUTS = (
    (
        ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"),
        ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?"),
    ),
    ((string.ascii_lowercase,), (string.ascii_uppercase,)),
)
_KEY_POSITIONS = [
    {
        key: (y, x)
        for rows in layout
        for y, row in enumerate(rows)
        for x, key in enumerate(row)
    }
    for layout in _KEYBOARD_LAYOUTS
]
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Normalises leetspeak substitutions and uppercase letters to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    f"@4310$57{string.ascii_uppercase}", f"aaeiosst{string.ascii_lowercase}"
)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
# Maps each date format's regex to the number of dates it can represent.
_DATE_FORMATS = {
    _YEAR: 200,
    **{"".join(order).replace("(?:19|20)", ""): 366 * 100 for order in _DATE_ORDERS},
    **{"".join(order): 366 * 200 for order in _DATE_ORDERS},
    **{"[-./_]".join(order): 366 * 200 * 4 for order in _DATE_ORDERS},
}
_DATE_PATTERNS = {
    re.compile(f"(?=({regex}))"): count for regex, count in _DATE_FORMATS.items()
}

MIN_WORD, MAX_WORD = 3, 24
_MIN_WALK_LENGTH = 3
_MAX_REPEAT_UNIT_LENGTH = 16
# An attacker has to guess which of the four kinds of pattern comes next.
_PATTERN_COST = math.log10(4)


class PatternMatch(NamedTuple):
    """A span of a password, with its pattern kind and guess cost."""

    kind: str
    start: int
    end: int
    cost: float


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """Return the cost of guessing ``value``, given the attacker's 1-based word ``ranks``."""
    return math.fsum(
        segment.cost for segment in find_min_cost_segmentation(value, ranks)
    )


def find_min_cost_segmentation(
    value: str, ranks: Mapping[str, int]
) -> list[PatternMatch]:
    """Split ``value`` into minimum-cost segments, using dynamic programming over prefixes."""
    matches_by_end = defaultdict(list)
    for match in find_patterns(value, ranks):
        matches_by_end[match.end].append(match)
    # The last segment of each prefix defaults to brute force unless a pattern is cheaper.
    costs, best_matches = array("d", [0]), {}
    for end, character in enumerate(value, 1):
        costs.append(costs[-1] + brute_force_cost(character))
        for match in matches_by_end.get(end, ()):
            if costs[match.start] + match.cost < costs[end]:
                costs[end], best_matches[end] = costs[match.start] + match.cost, match

    segments, end = [], len(value)
    while end:
        start = next((pos for pos in range(end, 0, -1) if pos in best_matches), 0)
        brute_force_match = PatternMatch(
            "brute_force", start, end, costs[end] - costs[start]
        )
        segments.append(best_matches.get(end, brute_force_match))
        end = segments[-1].start
    return segments[::-1]


def brute_force_cost(character: str) -> float:
    """Return the cost of brute-forcing a character's class: digit, lowercase or other printable."""
    return math.log10(10 if character.isdigit() else 26 if character.islower() else 59)


def find_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[PatternMatch]:
    """Yield every dictionary word, date, repeat and keyboard walk in ``value``."""
    matches_by_kind = {
        "word": _match_words(value, ranks),
        "date": _match_dates(value),
        "repeat": _match_repeats(value, ranks),
        "walk": _match_keyboard_walks(value),
    }
    for kind, matches in matches_by_kind.items():
        for start, end, cost in matches:
            yield PatternMatch(kind, start, end, cost + _PATTERN_COST)


def _match_words(
    value: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, int, float]]:
    """Yield dictionary word matches.

    The guess count is the word's rank, doubled if reversed and for each substituted or capitalised
    letter. An all-uppercase word counts as a single change.
    """
    normalized = value.translate(_LEET_TRANSLATION)
    for start in range(len(value)):
        for end in range(start + MIN_WORD, min(start + MAX_WORD, len(value)) + 1):
            word = normalized[start:end]
            original = value[start:end]
            for reversals, candidate in enumerate([word, word[::-1]]):
                if candidate in ranks:
                    n_changes = (
                        1
                        if original == word.upper()
                        else sum(map(str.__ne__, word, original))
                    )
                    yield start, end, math.log10(
                        ranks[candidate] << (reversals + n_changes)
                    )


def _match_dates(value: str) -> Iterator[tuple[int, int, float]]:
    for pattern, count in _DATE_PATTERNS.items():
        for match in pattern.finditer(value):
            yield *match.span(1), math.log10(count)


def _match_repeats(
    value: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, int, float]]:
    """Yield repeat matches. The guess count is that of the unit times the number of repetitions."""
    for size in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
        for match in re.finditer(rf"(?s)(.{{{size}}})\1+", value):
            unit = match[1]
            if unit not in (unit + unit)[1:-1]:
                yield *match.span(), guess_cost(unit, ranks) + math.log10(
                    len(match[0]) / size
                )


def _match_keyboard_walks(value: str) -> Iterator[tuple[int, int, float]]:
    """Yield keyboard walks, which are sequences of adjacent keys.

    The cost covers the starting key, plus the direction and length of each straight segment.
    """
    for positions in _KEY_POSITIONS:
        position_pairs = pairwise(map(positions.get, value))
        steps = [a and b and (b[0] - a[0], b[1] - a[1]) for a, b in position_pairs]
        start = 0
        for is_walk, run in groupby(steps, _NEIGHBOUR_OFFSETS.__contains__):
            lengths = [len(list(segment)) for _, segment in groupby(run)]
            end = start + sum(lengths) + 1
            if is_walk and end - start >= _MIN_WALK_LENGTH:
                choices = [
                    len(positions),
                    *(len(_NEIGHBOUR_OFFSETS) * length for length in lengths),
                ]
                yield start, end, sum(map(math.log10, choices))
            start = end - 1
