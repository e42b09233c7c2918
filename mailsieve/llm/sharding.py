"""Shard assignment by hierarchical weighted rendezvous hashing.

Each row is assigned a region, then a rack, then a shard. At each level, every child is scored by
hashing the row's key with the child's name and scaling by its subtree weight, and the highest score
wins (the straw buckets of Weil et al., "CRUSH", 2006). Rows are therefore distributed in proportion
to the weights, and never move between two siblings whose weights are both unchanged.

Implemented entirely with DataFrame functions.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    log,
    spark_partition_id,
    struct,
    transform,
)

from mailsieve.functions.hashing import uniform
from mailsieve.llm.columns import row_as_struct
from mailsieve.operators.lookup import lookup
from mailsieve.operators.ordering import running_totals
from mailsieve.runtime import checkpoint_to_shared_folder
from mailsieve.sources.folders import Folder
from mailsieve.sources.versioned import save

_CHILDREN_BY_PARENT_SCHEMA = (
    "array<array<struct<number: int, name: string, weight: double>>>"
)


class Shard(NamedTuple):
    """A leaf of the shard tree. A weight of 0 drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Build a tree of equally weighted shards numbered from 0, with ``racks`` per region and ``shards`` per rack."""
    numbers = range(regions * racks * shards)
    return [
        Shard(n, f"region-{n // (racks * shards)}", f"rack-{n // shards % racks}")
        for n in numbers
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with a new shard in its own region, so that rows move only to that shard.

    Adding the shard to an existing rack would also move some rows to other shards in that region.
    """
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(number, f"region-of-shard-{number}", "rack-0", weight)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the key's shard number, determined by its string value and the tree. Null is a valid key."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_child(child: Column) -> Column:
        score = log(uniform(key.cast("string"), child["name"])) / child["weight"]
        return struct(score, child["number"].alias("number"))

    node = lit(0)
    for level in _build_tree_levels(tree):
        children = from_json(lit(json.dumps(level)), _CHILDREN_BY_PARENT_SCHEMA)[node]
        node = array_max(transform(children, score_child))["number"]
    return node


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key_col: str = "doc_id",
    order_col: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based index in the shard ordered by the integer ``order_col``.

    Rows with equal keys share a shard. Ties and duplicate rows get consecutive slots, a null order
    value is treated as -1, and existing ``shard`` or ``slot`` columns are replaced.

    Rows are range-partitioned and sorted once, and each sorted run is offset by the sizes of earlier runs.
    Ties are broken by source partition id to avoid skew from a hot key or order value.
    """
    sort_key = coalesce(col(order_col).cast("bigint"), lit(-1))
    sharded = df.select(
        row_as_struct(),
        shard_for_key(col(key_col), tree).alias("shard"),
        sort_key.alias("place"),
    )
    ordered = sharded.withColumn("origin", spark_partition_id()).orderBy(
        "shard", "place", "origin"
    )
    sorted_runs = checkpoint_to_shared_folder(
        ordered.selectExpr(
            "row",
            "shard",
            "spark_partition_id() AS run",
            "monotonically_increasing_id() AS position",
        )
    )
    numbered = lookup(
        sorted_runs, _slot_offsets(sorted_runs), ["shard", "run"]
    ).withColumn("slot", expr("position + offset"))
    return numbered.withColumn("row", col("row").dropFields("shard", "slot")).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, out_dir: str) -> DataFrame:
    """Write sharded rows as a new version, partitioned by shard. Each file holds one sorted range of slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return save(ordered, Folder(sharded.sparkSession, out_dir), partition_by=["shard"])


def _slot_offsets(sorted_runs: DataFrame) -> DataFrame:
    """Compute the ``offset`` that converts consecutive positions to slots for each ``shard`` and ``run``."""
    run_sizes = checkpoint_to_shared_folder(
        sorted_runs.groupBy("shard", "run").agg(
            F.max("position").alias("last"), count("*").alias("end")
        )
    )
    run_ends = running_totals(run_sizes, ["shard"], "run", ["end"])
    return checkpoint_to_shared_folder(
        run_ends.selectExpr("shard", "run", "end - 1 - last AS offset")
    )


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Build the region, rack and shard levels, each as lists of child nodes indexed by parent number."""
    levels, parents = [], [()]
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in sorted(tree):
            weights[(shard.region, shard.rack, shard.number)[:depth]] += shard.weight
        nodes = sorted(path for path, weight in weights.items() if weight)
        children = defaultdict(list)
        for index, path in enumerate(nodes):
            number = path[-1] if depth == 3 else index
            children[path[:-1]].append(
                {"number": number, "name": json.dumps(path), "weight": weights[path]}
            )
        levels.append([children[parent] for parent in parents])
        parents = nodes
    return levels
