"""Connected components by iterative local contraction.

Each task computes the components of its own edges in bounded batches. A node that appears in several local
components creates edges between their roots. These contracted edges, which never outnumber the input edges, are
the input to the next iteration. Each root is its component's lowest-ranked node in a fixed pseudorandom order, and
contracted edges are partitioned by their higher-ranked endpoint, so chains shrink geometrically and the edges of a
high-degree node are spread across all tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import ColumnBatch, map_batches, splitmix64
from tillvoice.sources.scratch import materialise


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each ``node`` to its ``component``, a representative node. ``edges`` has two non-null long columns."""

    def contract_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * links_per_task:
                yield _find_local_roots(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _find_local_roots(pa.concat_batches(buffer))

    levels = []
    while True:
        # Sort the edges so that a retried task finds the same local components.
        local_roots = map_batches(
            edges.sortWithinPartitions(*edges.columns),
            contract_partition,
            "node long, rank long, root long",
        )
        ranked_roots = F.sort_array(F.collect_set(F.struct("rank", "root")))
        nodes = materialise(
            local_roots.groupBy("node").agg(ranked_roots["root"].alias("roots")),
            "local-components",
        )
        min_root = F.col("roots")[0]
        levels.append(nodes.select("node", min_root.alias("component")))
        root_edges = nodes.select(
            F.explode(F.array_remove("roots", min_root)).alias("later"),
            min_root.alias("first"),
        )
        if not (edge_count := root_edges.count()):
            break
        edges = root_edges.distinct().repartition(
            math.ceil(edge_count / links_per_task), "later"
        )

    components = levels.pop()
    while levels:
        merged = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        joined = levels.pop().join(merged, "component", "left")
        components = joined.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _find_local_roots(edges: pa.RecordBatch) -> ColumnBatch:
    """Run union-find: link each root to its lowest-ranked neighbour and compress paths until no edge spans two trees."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    ranks, first_indices, inverse = np.unique(
        splitmix64(endpoints.view(np.uint64)).view(np.int64), True, True
    )
    src, dst = inverse.reshape(2, -1)
    parent = np.arange(len(ranks))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return {
        "node": endpoints[first_indices],
        "rank": ranks[parent],
        "root": endpoints[first_indices][parent],
    }
