"""A single decision maker's judgments, passed as a job parameter rather than as a table."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators.ahp import judgments, weights
from weighbridge.operators.ahp.hierarchy import Hierarchy
from weighbridge.sources.tables import create_small_dataframe


class Judgment(NamedTuple):
    """Under ``parent_path``, ``crit_a`` is ``ratio`` times as important as ``crit_b``."""

    parent_path: str
    crit_a: str
    crit_b: str
    ratio: float


@dataclass(frozen=True)
class Preferences:
    """A criteria tree, defined by its leaf paths, with a judgment for every pair of siblings."""

    leaves: Sequence[str]
    judgments: Sequence[Judgment]

    @classmethod
    def from_file(cls, path: str) -> "Preferences":
        """Load JSON: ``{"leaves": [path, ...], "judgments": [[parent, a, b, ratio], ...]}``."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            config["leaves"], [Judgment(*entry) for entry in config["judgments"]]
        )

    def solve(
        self,
        spark: SparkSession,
        random_index: weights.RandomIndex = weights.RANDOM_INDEX,
    ) -> tuple[dict[str, float], DataFrame]:
        """Return the leaf weights by name, and a report of each set's weights and consistency."""
        hierarchy = Hierarchy.from_paths(self.leaves)
        judgments_df = create_small_dataframe(
            spark,
            [
                (i, 0, *entry[:3], float(entry[3]))
                for i, entry in enumerate(self.judgments)
            ],
            "judgment_id long, profile_id long, parent_path string,"
            " crit_a string, crit_b string, ratio double",
        )
        sets = judgments.build_judgment_sets(
            judgments.get_latest_answers(judgments_df, hierarchy), hierarchy
        )
        report = weights.build_weights_report(sets, random_index).drop(
            judgments.PROFILE
        )
        rows = report.collect()

        incomplete_parents = set(hierarchy.judged_parents) - {
            row.parent_path for row in rows
        }
        if incomplete_parents:
            raise ValueError(
                f"Every pair under {sorted(incomplete_parents)} needs a ratio above 0."
            )
        local_weights = {
            f"{row.parent_path}/{row.criterion}": row.weight for row in rows
        }
        leaf_weights: dict[str, float] = {}
        for leaf in map(hierarchy.nodes.get, self.leaves):
            global_weight = math.prod(
                local_weights[path] for path in hierarchy.judged_steps(leaf)
            )
            leaf_weights[leaf.criterion] = (
                leaf_weights.get(leaf.criterion, 0.0) + global_weight
            )
        return leaf_weights, create_small_dataframe(spark, rows, report.schema.toDDL())


# The standard purchasing preferences and their precomputed leaf weights.
STANDARD_PREFERENCES = Preferences(
    leaves=(
        "standard/cost/price",
        "standard/quality/product",
        "standard/quality/service",
        "standard/quality/documentation",
        "standard/lead_time/lead_time",
        "standard/lead_time/flexibility",
    ),
    judgments=(
        Judgment("standard", "cost", "quality", 1.2),
        Judgment("standard", "cost", "lead_time", 1.4),
        Judgment("standard", "quality", "lead_time", 1),
        Judgment("standard/quality", "product", "service", 1),
        Judgment("standard/quality", "product", "documentation", 1.5),
        Judgment("standard/quality", "service", "documentation", 1.4),
        Judgment("standard/lead_time", "lead_time", "flexibility", 2),
    ),
)
STANDARD_WEIGHTS = {
    "price": 0.3932,
    "product": 0.1170112,
    "service": 0.114366,
    "documentation": 0.0798228,
    "lead_time": 0.19707652,
    "flexibility": 0.09852348,
}
