"""Connected components for entity resolution.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converge in few iterations even on long chains.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmill.operators.joins import lookup_join
from nestmill.operators.staging import iterate_until

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, root) for every bigint node that is connected to a smaller one.

    The root is the smallest node in the component. Each iteration is checkpointed to the shared scratch
    directory, so lineage stays short and a lost executor recomputes at most one iteration.
    """
    links = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links = _contract_links(links.filter(F.col("node") != F.col("root")))
    return iterate_until(
        links, lambda df: _contract_links(_small_star(_large_star(df))), _is_star_forest
    )


def _contract_links(links: DataFrame) -> DataFrame:
    return links.distinct().mapInArrow(_contract_batches, "node bigint, root bigint")


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to the minimum neighbour of its smaller endpoint."""
    min_neighbours_df = links.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return lookup_join(links, min_neighbours_df, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = links.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(links, min_neighbours_df, ["node"]).select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints_df = links.unpivot([], ["node", "root"], "role", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count_if(F.col("role") == "node").alias("up"), F.count("*").alias("all")
    )
    return degrees_df.filter((F.col("up") > 0) & (F.col("all") > 1)).isEmpty()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the components within each batch into stars to reduce the number of iterations."""
    for batch in batches:
        ids, endpoints = np.unique(
            np.stack([c.to_numpy() for c in batch.columns]), return_inverse=True
        )
        root = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        is_child = root != np.arange(len(ids))
        yield pa.record_batch({"node": ids[is_child], "root": ids[root[is_child]]})
