"""Small, skewed edge-case tables where one hot key or tied value covers about a third of the rows.

All data, including the malformed text, is synthetic.
"""

import itertools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 1, 1)
CSV_HEADER = ",".join(
    ["id", *[f"feature{number}" for number in range(1, 11)], "treatment", "label"]
)
EDGE_CASE_STRINGS = ["", " a ", 'say "hi"', "back\\slash", "tab\tline\nend\r"]
EDGE_CASE_STRINGS += ["ação", "日本語 😀", "[]", "null", None]


def write_all_tables(folder: Path, like: Path) -> None:
    """Write all tables to ``folder``, reusing the schemas and ``criteria`` rows from ``like``."""
    rng = random.Random(7)
    criteria = [
        tuple(row.values())
        for row in pq.read_table(like / "criteria.parquet").to_pylist()
    ]
    rows_by_table = {
        "offers": make_offers(rng),
        "portfolios": make_portfolios(),
        "subjects": make_subjects(rng),
        "prospects": make_prospects(rng),
        "trial_lines": trial_lines(rng),
        "score_log": score_log(rng),
        "criteria": criteria,
        "judgments": judgments(rng, criteria),
        "bids": make_bids(rng),
        "readings": make_readings(rng),
        "doc_headers": doc_headers(rng),
        "doc_arrays": doc_arrays(rng),
        **make_customer_tables(rng),
    }
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        write_table(folder, name, rows, like)


def write_table(folder: Path, name: str, rows: list[tuple], like: Path) -> None:
    schema = pq.read_schema(like / f"{name}.parquet")
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def make_portfolios() -> list[tuple]:
    return [
        (1, 60_000.0, 40, 0.7, 2.0, 0.75),
        (2, 0.0, 0, 0.5, 1.5, None),
        (3, 1e30, 0, 0.7, 2.5, 0.4),
        (4, 500.5, 25, 0.1, 1.01, 1.0),
        (5, -0.0, 3, 1.0, 7.77, 0.0),
        (6, 9_000.0, 1, 0.6, 1.0, 0.62),
        (7, 0.0, 0, 0.7, 2.0, 0.9),
        (8, 0.0, 0, 0.7, 2.0, None),
        (9, 100.0, 1, 0.7, 2.0, None),
        (10, 100.0, 1, 0.7, 2.0, None),
    ]


def make_offers(rng: random.Random) -> list[tuple]:
    tiers, subtiers = [1, 2, 3, None], [1, 2, None]

    def make_offer() -> tuple:
        is_tied = rng.random() < 0.35
        edge_case_amounts = [
            0.01,
            0.05,
            10.1,
            None,
            round(rng.uniform(1, 9_000), 2),
            749.9,
            749.9,
        ]
        amount = rng.choice(edge_case_amounts)
        amount = round(rng.uniform(1, 12_000), 2) if rng.random() < 0.6 else amount
        return (
            rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 99, None]),
            rng.choice([1, rng.randrange(300), _maybe_null(rng, rng.randrange(500))]),
            *(
                (2, 1, 249.9)
                if is_tied
                else (*map(rng.choice, (tiers, subtiers)), amount)
            ),
            _maybe_null(
                rng, rng.choice([0, 12.5, 33.3333, 50, 100, *range(20, 41)]) / 100
            ),
        )

    rows = [make_offer() for _ in range(4_500)]
    # Edge cases: a one-cent discount scaled up to a large budget, zero discount, and a null amount.
    rows += [(7, 2, 4, 1, 999_999.99, 0.0), (7, 2, 4, 1, 1.0, 0.01)]
    rows += [(8, 2, 4, 1, 10.0, 0.0), (9, 2, 1, 1, None, None)]
    return [
        (i, *row, START_TIME + timedelta(hours=rng.randrange(2_400)))
        for i, row in enumerate(rows)
    ]


def features(rng: random.Random) -> list[float]:
    unscaled = [rng.gauss(0, 1), rng.gauss(500, 90)]
    return [*unscaled, *[round(rng.random(), 1) for _ in range(7)], 3.0]


def sample_treatment_and_label(
    rng: random.Random, values: list[float]
) -> tuple[int, int]:
    treatment = int(rng.random() < 1 / (1 + math.exp(-0.8 * values[0])))
    odds = math.exp(1.6 * values[0] + 2 * values[3] + treatment - 2.2)
    return treatment, int(rng.random() < odds / (1 + odds))


def make_subjects(rng: random.Random) -> list[tuple]:
    shared_features, rows = features(rng), []
    for subject_id in range(700):
        values = list(shared_features) if subject_id % 3 == 0 else features(rng)
        treatment, label = sample_treatment_and_label(rng, values)
        if rng.random() < 0.06:
            values[rng.randrange(10)] = rng.choice([None, math.nan])
        campaign = rng.choice([1, 1, 2, _maybe_null(rng, rng.randrange(3, 12))])
        codes = [rng.choice([code] * 30 + [None, 2]) for code in (treatment, label)]
        rows.append((subject_id, campaign, *values, *codes))
    # One campaign with no control group, and one with a single label class in one arm.
    rows += [(1_000 + i, 20, *features(rng), 1, i % 2) for i in range(6)]
    rows += [(1_100 + i, 21, *features(rng), i % 2, int(i % 4 == 1)) for i in range(40)]
    return rows


def make_prospects(rng: random.Random) -> list[tuple]:
    rows = [
        (i, *features(rng), START_TIME + timedelta(days=rng.randrange(90)))
        for i in range(60)
    ]
    rows += [
        (60, None, *features(rng)[1:], START_TIME),
        (61, *features(rng)[1:], math.nan, START_TIME),
    ]
    return rows + [rows[0]] * 30 + rows[-2:]


def trial_lines(rng: random.Random) -> list[tuple]:
    def make_csv_line(row_id: int) -> str:
        values = features(rng)
        return ",".join(
            map(str, [row_id, *values, *sample_treatment_and_label(rng, values)])
        )

    ones = ",1" * 9
    edge_case_lines = [
        "",
        " ",
        "\t",
        CSV_HEADER,
        ",",
        "," * 12,
        "," * 13,
        "1;2;3",
        "#1,2",
        "x" * 20_000,
    ]
    feature1_values = ["NA", " 1", "1 ", "+1", ".5", "1.", "NaN", "1d"]
    feature1_values += ["1e-3", "-2E5", "1e+2", "-0", "", "١", "1\\", "1,5"]
    edge_case_lines += [f"1,{field}{ones},0,1" for field in feature1_values]
    edge_case_lines += [
        f"{field},1{ones},0,1" for field in ("9" * 19, "9" * 18, "1.0", "-007", "")
    ]
    suffixes = ["2147483648,1", "7,-1", "1.0,0", "1,", "1", "1,1,"]
    edge_case_lines += [f"1,1{ones},{suffix}" for suffix in suffixes]
    edge_case_lines += ["1," * 25_000, f"1,\x001\x00{ones},0,1", f"1,1e999{ones},0,1"]
    lines_by_file = {
        "big.csv": [make_csv_line(row_id) for row_id in range(260)]
        + edge_case_lines
        + [make_csv_line(0)] * 2,
        "with space & sign=1%.csv": [
            make_csv_line(row_id) for row_id in range(300, 340)
        ]
        + edge_case_lines[:6],
        "007": [f"5,{ones},1,0"],
        "header only.csv": [],
    }
    numbered_lines = [
        (file_name, line_number, text)
        for file_name, lines in lines_by_file.items()
        for line_number, text in enumerate([CSV_HEADER, *lines], start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(numbered_lines)]


def score_log(rng: random.Random) -> list[tuple]:
    rows = []
    for score_id in range(1_500):
        near_tie_score = 0.41 + score_id * 1e-8
        score = rng.choice(
            [0.5, 0.5, 0.0, 1.0, 0.3, round(rng.random(), 6), near_tie_score]
        )
        rows.append(
            (
                score_id,
                rng.choice(
                    [1, _maybe_null(rng, rng.randrange(300)), rng.randrange(300)]
                ),
                rng.choice([1, 1, rng.randrange(2, 30)]),
                rng.choice(["treated", "untreated"]),
                rng.choice([[1 - score, score]] * 30 + [None, [], [1.0], [0.2, None]]),
                rng.choice([0, 1] * 9 + [None, 3]),
                rng.choice([int(rng.random() < score)] * 18 + [None, 2]),
                START_TIME + timedelta(days=rng.randrange(70)),
            )
        )
    return rows + rows[::7] + [rows[5]] * 300


def judgments(rng: random.Random, criteria: list[tuple]) -> list[tuple]:
    children = {}
    for _, tree, parent, criterion in sorted(criteria):
        children.setdefault((tree, parent), []).append(criterion)
    trees = sorted({tree for tree, _ in children})

    def make_comparisons(profile: int, tree: str, response_rate: float) -> list[tuple]:
        return [
            (
                profile,
                parent,
                *rng.sample(pair, 2),
                rng.choice([1, 1, 2, 3, 1.5, 9, 1 / 3, 0.5]),
            )
            for (parent_tree, parent), names in children.items()
            for pair in itertools.combinations(names, 2)
            if parent_tree == tree and rng.random() < response_rate
        ]

    rows = [
        row
        for profile in range(30)
        for row in make_comparisons(profile, trees[profile % 5], 1)
    ]
    rows += [
        row
        for profile in range(30, 70)
        for row in make_comparisons(profile, trees[profile % 5], 0.6)
    ]
    rows += [
        row for _ in range(6) for tree in trees for row in make_comparisons(1, tree, 1)
    ]
    rows += [(*rng.choice(rows[:200])[:4], ratio) for ratio in (None, 0.0, -1.0, None)]
    rows += [
        (2, "flat", "price", name, 3.0) for name in ("price", "Product", "service ")
    ]
    rows += [(2, "nowhere", "a", "b", 2.0), (2, "standard/cost", "price", "price", 1.0)]
    # Rounding ties: this ratio gives weights of exactly 0.03125 and 0.96875.
    rows += [(80, "standard/lead_time", "lead_time", "flexibility", 31.0)]
    rows = [
        (i, *row, START_TIME + timedelta(days=rng.randrange(60)))
        for i, row in enumerate(rows)
    ]
    return rows + rows[::9]


def make_bids(rng: random.Random) -> list[tuple]:
    def sample_ratings() -> list[int | None]:
        if rng.random() < 0.33:
            return [90, 90, 80, 70, 90, 85]
        return [_maybe_null(rng, rng.randint(1, 100)) for _ in range(6)]

    def sample_skewed_key(n_keys: int) -> int | None:
        return rng.choice(
            [1, rng.randrange(n_keys), _maybe_null(rng, rng.randrange(n_keys))]
        )

    rows = [
        (bid_id, sample_skewed_key(40), sample_skewed_key(90), *sample_ratings())
        for bid_id in range(900)
    ]
    return rows + [(900, 3, 500, *[None] * 6), (901, 3, 501, *[None] * 6)]


def make_series_pairs() -> list[tuple[np.ndarray, np.ndarray]]:
    noise = np.random.default_rng(3).normal
    stationary = noise(size=900)
    random_walk = noise(size=160).cumsum()
    return [
        (0.6 * np.roll(stationary, 1) + noise(size=900), stationary),
        (2 * np.append(0, random_walk[:-1]) + noise(size=160) + 50, random_walk),
        (noise(size=150).cumsum() + 5_000, noise(size=150).cumsum() * 0.01),
        (noise(size=170).cumsum().cumsum(), noise(size=170).cumsum().cumsum()),
        (noise(size=140).cumsum().cumsum().cumsum(), noise(size=140).cumsum()),
        (noise(size=20), noise(size=20)),
        (noise(size=22).cumsum(), noise(size=22).cumsum()),
        (noise(size=19), noise(size=19)),
        (noise(size=3), noise(size=3)),
        (noise(size=1), noise(size=1)),
        (np.full(60, 7.1), noise(size=60)),
        (2 * random_walk[:70], random_walk[:70]),
        (np.roll(stationary[:50], 1), stationary[:50]),
        (noise(size=45), np.arange(45) * 0.1),
        (noise(size=40), np.full(40, math.nan)),
    ]


def make_readings(rng: random.Random) -> list[tuple]:
    points = [
        (
            series_id,
            series_id % 2,
            START_TIME + timedelta(hours=24 if series_id else 6) * step,
            y,
            x,
        )
        for series_id, pair in enumerate(make_series_pairs())
        for step, (y, x) in enumerate(zip(*pair, strict=True))
    ]
    superseded = [(*point[:3], 1e6, None) for point in rng.sample(points, 80)]
    retractions = [
        (*point[:3], rng.choice([None, math.nan]), point[4])
        for point in points[200:260]
    ]
    retractions += [(*point[:4], None) for point in rng.sample(points[:1_000], 25)]
    rows = [
        (reading_id, *point, START_TIME + timedelta(days=rng.randrange(300)))
        for reading_id, point in enumerate(superseded + points + retractions)
    ]
    return rows + rows[::11] + [rows[500]] * 200


def doc_headers(rng: random.Random) -> list[tuple]:
    return [
        (
            header_id,
            rng.choice([1, 2, None]),
            rng.choice([1, None]),
            *rng.sample(EDGE_CASE_STRINGS, 2),
        )
        for header_id in range(25)
    ]


def doc_arrays(rng: random.Random) -> list[tuple]:
    quantities = ["1", "-2.5", "0.001", "999999999.999"]
    quantities += ["1.0000", "1\n", " 1", "1,5", "١", "", None]

    def sample_array(choices: list) -> list | None:
        return _maybe_null(rng, rng.choices(choices, k=rng.choice([0, 0, 2, 2, 3])))

    return [
        (
            row_id,
            rng.choice(
                [1, 1, 99, rng.randrange(20), _maybe_null(rng, rng.randrange(20))]
            ),
            rng.choice(["goods", "goods", "fees", "remarks", "Goods", "fees ", None]),
            sample_array(["A", "a", "A ", None]),
            sample_array(EDGE_CASE_STRINGS),
            sample_array(quantities),
        )
        for row_id in range(500)
    ]


def make_customer_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_customer_id() -> int | None:
        return rng.choice([1, 99, _maybe_null(rng, rng.randrange(20))])

    def sample_timestamp() -> datetime | None:
        return _maybe_null(rng, START_TIME + timedelta(hours=rng.randrange(30)))

    def sample_text() -> str | None:
        return rng.choice(EDGE_CASE_STRINGS)

    events = [
        (
            i % 9,
            sample_timestamp(),
            sample_customer_id(),
            sample_text(),
            1.0,
            sample_text(),
        )
        for i in range(300)
    ]
    return {
        "customer": [(i, sample_text(), 1, 1.0, sample_text()) for i in range(25)],
        "orders": [
            (
                i,
                sample_customer_id(),
                sample_text(),
                1.0,
                sample_timestamp(),
                sample_text(),
            )
            for i in range(120)
        ],
        "events": events + events[:20],
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value
