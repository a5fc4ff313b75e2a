"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the lowest-hashed node reachable within one block of edges,
which covers at least its neighbours, then merges nodes with the same label. This shrinks the graph
by a constant factor regardless of topology, so even a long path needs only a logarithmic number
of iterations, and no step has to collect a whole component in one task.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.frames import compact_partitions
from duebook.operators.joins import null_safe_join
from duebook.sources.scratch import checkpointed

# Maximum number of Arrow batches of edges a task contracts at a time, regardless of partition size.
MAX_BATCHES_IN_MEMORY = 64

# Coalesce small partitions to about this many edges, since more edges per task means more contraction per iteration.
EDGES_PER_TASK = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (`a`, `b`) with its `component`, the id of one of its members."""
    edges = checkpointed(compact_partitions(edges))
    mappings = []
    while (n_edges := edges.count()) or not mappings:
        coalesced_edges = edges.coalesce(n_edges // EDGES_PER_TASK + 1)
        mappings.append(
            checkpointed(
                _label_by_min_hash_neighbour(coalesced_edges, seed=len(mappings))
            )
        )
        edges = checkpointed(_contract_edges(edges, mappings[-1]))

    # Compose the label mappings in reverse, from the last and smallest, so each is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = null_safe_join(mapping, final_labels, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while columns := [
            np.stack(batch.columns) for batch in islice(batches, MAX_BATCHES_IN_MEMORY)
        ]:
            ids, hashes = np.hstack(columns).reshape(2, -1)
            # Union-find: index nodes in hash order and attach each tree to the adjacent tree with the lowest root.
            hashes, first_indices, endpoints = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes, (a, b), root = (
                ids[first_indices],
                endpoints.reshape(2, -1),
                np.arange(len(hashes)),
            )
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "offer": nodes[root], "hash": hashes[root]}
            )

    hashed = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"hash_{endpoint}")
            for endpoint in "ab"
        ],
    )
    candidate_labels = hashed.mapInArrow(
        label_local_components, "node long, offer long, hash long"
    )
    return candidate_labels.groupBy("node").agg(
        F.min_by("offer", "hash").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        relabelled = null_safe_join(
            edges.withColumnRenamed(endpoint, "node"), mapping, ["node"]
        )
        edges = relabelled.drop("node").withColumnRenamed("component", endpoint)
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
