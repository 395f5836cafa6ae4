"""AHP criteria hierarchies. These are small configuration data, with an enforced size limit."""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.sources.tables import create_small_dataframe

MAX_NODES = 10_000


class Node(NamedTuple):
    """A non-root criterion, identified by its path because names can repeat across levels."""

    node_path: str
    tree: str
    parent_path: str
    criterion: str


class Hierarchy:
    """One or more criteria trees of any depth."""

    def __init__(self, nodes: Iterable[Node]) -> None:
        self.nodes = {node.node_path: node for node in sorted(nodes)}
        children = defaultdict(list)
        for node in self.nodes.values():
            children[node.parent_path].append(node)
        self.children: dict[str, list[Node]] = dict(children)

    @classmethod
    def from_table(cls, criteria_df: DataFrame) -> "Hierarchy":
        """Build a hierarchy from a table whose columns are the fields of ``Node``."""
        rows = criteria_df.select(*Node._fields).take(MAX_NODES + 1)
        if len(rows) > MAX_NODES:
            raise ValueError(f"The criteria trees may have at most {MAX_NODES} nodes.")
        return cls(Node(*row) for row in rows)

    @classmethod
    def from_paths(cls, leaf_paths: Iterable[str]) -> "Hierarchy":
        """Build a hierarchy from leaf paths such as ``"root/quality/service"``."""
        return cls(
            {
                Node(
                    "/".join(parts[: depth + 1]),
                    parts[0],
                    "/".join(parts[:depth]),
                    parts[depth],
                )
                for parts in (path.split("/") for path in leaf_paths)
                for depth in range(1, len(parts))
            }
        )

    @property
    def leaves(self) -> list[Node]:
        return [node for path, node in self.nodes.items() if path not in self.children]

    @property
    def judged_parents(self) -> dict[str, list[Node]]:
        """The parents that have multiple children and therefore require pairwise judgments."""
        return {
            parent: nodes for parent, nodes in self.children.items() if len(nodes) > 1
        }

    def judged_steps(self, leaf: Node) -> list[str]:
        """Return the node paths from root to leaf, skipping nodes without siblings (weight 1)."""
        paths, node = [], leaf
        for _ in self.nodes:
            if len(self.children[node.parent_path]) > 1:
                paths.append(node.node_path)
            if node.parent_path not in self.nodes:
                return paths[::-1]
            node = self.nodes[node.parent_path]
        raise ValueError(f"The criteria above {leaf.node_path} form a cycle.")

    def parent_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per judged parent with its children, marked for broadcast."""
        rows = [
            (
                parent,
                nodes[0].tree,
                [n.criterion for n in nodes],
                [n.node_path for n in nodes],
            )
            for parent, nodes in self.judged_parents.items()
        ]
        schema = "parent_path string, tree string, children array<string>, paths array<string>"
        return F.broadcast(create_small_dataframe(spark, rows, schema))

    def leaf_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per leaf with its ``judged_steps`` and its tree's judged parent count."""
        parent_trees = [nodes[0].tree for nodes in self.judged_parents.values()]
        rows = [
            (
                leaf.tree,
                parent_trees.count(leaf.tree),
                leaf.criterion,
                self.judged_steps(leaf),
            )
            for leaf in self.leaves
        ]
        schema = "tree string, n_parents long, criterion string, steps array<string>"
        return F.broadcast(create_small_dataframe(spark, rows, schema))
