"""Resolve parent links to their roots by pointer jumping, in O(log(depth)) passes.

Every node tracks a *path* towards its root: it ends at ``top`` after ``depth`` edges, and ``above`` is the
parent of ``top``. A *jump* extends the path by appending the path of ``above``. Each pass makes several
jumps, so path lengths multiply from pass to pass. A path is *closed* and removed from the active set as
soon as it leads outside that set, which makes each pass far smaller than the previous one. Finally, paths
closed in later passes are extended with those closed in earlier passes.

Nodes with many descendants skew these joins. Both sides of each join come directly from a shuffle, which
adaptive query execution (AQE) requires in order to split a hot key across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillvoice.sources.scratch import materialise

# Each jump shuffles every active node. All nodes are active in the first pass, and a few jumps close most paths.
FIRST_PASS_JUMPS = 3
LATER_PASS_JUMPS = 9


def find_roots(
    nodes_df: DataFrame, node_col: str, parent_col: str, mark: Column | None = None
) -> DataFrame:
    """Return one row per node with its ``root``, ``depth`` and ``nearest`` marked ancestor.

    Node ids must be unique and non-null. A node whose parent is null or missing is a root. ``nearest`` is a
    struct of node, hops and value for the closest ancestor, including the node itself, whose ``mark`` is not
    null. All three columns are null for nodes in a cycle and their descendants.
    """
    mark = F.lit(None).cast("string") if mark is None else mark
    zero_hops = F.lit(0).cast("long")
    own_mark = F.struct(
        F.col(node_col).alias("node"), zero_hops.alias("hops"), mark.alias("value")
    )
    active_df = nodes_df.select(
        F.col(node_col).alias("node"),
        F.col(node_col).alias("top"),
        zero_hops.alias("depth"),
        F.col(parent_col).alias("above"),
        F.when(mark.isNotNull(), own_mark).alias("nearest"),
    )

    closed_dfs = []
    stride = 1
    num_jumps = FIRST_PASS_JUMPS
    while True:
        closed_df, active_df, max_closed_depth = _run_pass(active_df, num_jumps)
        closed_dfs.append(closed_df)
        # An open path that leads to a root has an ancestor whose path closed only on the last jump.
        # If no path needed that many jumps, every remaining open path leads into a cycle.
        if max_closed_depth < num_jumps * stride - 1:
            break
        stride = stride * (num_jumps + 1)
        num_jumps = LATER_PASS_JUMPS

    resolved_df = closed_dfs.pop()
    for earlier_df in reversed(closed_dfs):
        resolved_df = (
            _extend_paths(resolved_df, earlier_df, times=1)
            .drop("open")
            .unionByName(earlier_df)
        )
    roots_df = resolved_df.select(
        "node", F.col("top").alias("root"), "depth", "nearest"
    )
    return roots_df.unionByName(
        active_df.select("node"), allowMissingColumns=True
    ).withColumnRenamed("node", node_col)


def _run_pass(active_df: DataFrame, num_jumps: int) -> tuple[DataFrame, DataFrame, int]:
    """Extend all active paths and return the closed paths, the open paths and the maximum closed depth."""
    observation = Observation()
    is_open = F.col("open")
    max_closed_depth = F.coalesce(
        F.max(F.when(~is_open, F.col("depth"))), F.lit(0)
    ).alias("longest")
    paths_df = _extend_paths(active_df, active_df, num_jumps).observe(
        observation, max_closed_depth
    )
    materialised_df = materialise(paths_df, "ancestry")
    return (
        materialised_df.filter(~is_open).drop("open"),
        materialised_df.filter(is_open).drop("open"),
        observation.get["longest"],
    )


def _extend_paths(paths_df: DataFrame, lookup_df: DataFrame, times: int) -> DataFrame:
    """Repeatedly append the lookup path that starts at ``above``; ``open`` flags paths that may extend further."""
    next_df = lookup_df.select(
        F.col("node").alias("start"),
        F.struct("top", "depth", "above", "nearest").alias("on"),
    )
    # Closed paths use their own node as a dummy join key, since null keys would all land in one partition.
    join_condition = (
        F.when(F.col("open"), F.col("above")).otherwise(F.col("node")) == F.col("start")
    ) & F.col("open")
    hops = F.col("depth") + 1
    inherited_mark = F.col("on.nearest").withField(
        "hops", F.col("on.nearest.hops") + hops
    )
    extended_cols = [
        F.coalesce("on.top", "top").alias("top"),
        F.coalesce(F.col("on.depth") + hops, "depth").alias("depth"),
        F.nvl2("start", "on.above", "above").alias("above"),
        F.coalesce("nearest", inherited_mark).alias("nearest"),
        F.col("on.above").isNotNull().alias("open"),
    ]
    paths_df = paths_df.withColumn("open", F.col("above").isNotNull())
    for _ in range(times):
        paths_df = paths_df.join(next_df, join_condition, "left").select(
            "node", *extended_cols
        )
    return paths_df
