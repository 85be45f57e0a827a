"""Connected components, computed in memory within a task or distributed for graphs of any size."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.runtime import persist_as_parquet

# Maximum number of edges a single task processes in memory (about 50 MB).
MAX_LINKS_PER_TASK = 250_000


class UnionFind:
    """A disjoint-set forest that tracks components of zero-indexed nodes as edges are added."""

    def __init__(self, size: int):
        self._root = np.arange(size)
        self._waiting, self._waiting_links = [], 0

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Buffer edges, merging them in bulk once the buffer has as many edges as nodes."""
        self._waiting.append((src, dst))
        self._waiting_links += len(src)
        if self._waiting_links >= len(self._root):
            self.roots()

    def roots(self) -> np.ndarray:
        """Merge buffered edges and return the smallest node id in each node's component."""
        parent = self._root.copy()
        src, dst = parent[np.hstack([np.empty((2, 0), np.int64), *self._waiting])]
        while (needs_merge := src != dst).any():
            src, dst = src[needs_merge], dst[needs_merge]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            src, dst = parent[src], parent[dst]
        self._root, self._waiting, self._waiting_links = parent, [], 0
        return parent


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Assign a component ``label`` to every ``node`` in the edge list (``left``, ``right``).

    Each iteration contracts the graph by relabelling every node with whichever of itself and its
    neighbours has the lowest hash, salted per iteration. This removes a constant fraction of the
    nodes on average regardless of topology, so even long chains need only a logarithmic number of
    iterations. Minima are partially aggregated before each shuffle, and the joins are plain
    equi-joins that Spark can split when a high-degree node causes skew.

    Once at most ``max_task_edges`` edges remain, a single task labels the rest in memory. This
    gives the same components and avoids a long tail of iterations that each merge only a few nodes.
    """
    label_mappings = []
    for iteration in count():
        bidirectional_edges = F.array(
            F.struct(F.col("left").alias("node"), F.col("right").alias("other")),
            F.struct(F.col("right").alias("node"), F.col("left").alias("other")),
        )
        node_hash, neighbour_hash = (
            F.xxhash64(F.lit(iteration), name) for name in ("node", "other")
        )
        min_hash_node = F.when(node_hash <= neighbour_hash, F.col("node")).otherwise(
            F.col("other")
        )
        label_mapping = persist_as_parquet(
            edges.select(F.inline(bidirectional_edges))
            .groupBy("node")
            .agg(
                F.min_by(min_hash_node, F.least(node_hash, neighbour_hash)).alias(
                    "label"
                )
            ),
            "renaming",
        )
        label_mappings.append(label_mapping)
        for endpoint in ("left", "right"):
            edges = edges.join(label_mapping.toDF(endpoint, "label"), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
        edges = persist_as_parquet(
            edges.filter(F.col("left") != F.col("right"))
            .select(F.least("left", "right"), F.greatest("left", "right"))
            .toDF("left", "right")
            .distinct(),
            "links",
        )
        if edges.count() <= max_task_edges:
            break

    labels = edges.coalesce(1).mapInArrow(_label_in_memory, "node bigint, label bigint")
    for previous_mapping in reversed(label_mappings):
        labels = previous_mapping.join(
            labels.toDF("label", "later"), "label", "left"
        ).select("node", F.coalesce("later", "label").alias("label"))
    return labels


def _label_in_memory(batches):
    edges = [[column.to_numpy() for column in batch.columns] for batch in batches]
    nodes, indices = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edges]), return_inverse=True
    )
    union_find = UnionFind(len(nodes))
    union_find.link(*indices.reshape(2, -1))
    yield pa.record_batch([nodes, nodes[union_find.roots()]], ["node", "label"])
