"""Connected components of a graph whose node IDs are longs, for graphs and components of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from skyledger.llm.shuffles import Store, join_totals, map_groups

LINKS_PER_TASK = 2**19

_LINKS = "node long, parent long"


def _contract_to_stars(links: pa.RecordBatch) -> Iterator[list]:
    """Contract links into star graphs, in which each node points to the smallest node reachable from it."""
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    yield [nodes[is_child], nodes[roots[is_child]]]


def _contract_within_partitions(links: DataFrame, links_per_task: int) -> DataFrame:
    """Contract materialized links within each partition, in bounded batches, to reduce shuffle size."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first_batch in batches:
            buffered = [first_batch]
            while (
                sum(map(len, buffered)) < links_per_task
                and (batch := next(batches, None)) is not None
            ):
                buffered.append(batch)
            yield pa.record_batch(
                next(_contract_to_stars(pa.concat_batches(buffered))),
                ["node", "parent"],
            )

    return links.coalesce(links.count() // links_per_task + 1).mapInArrow(
        contract_partition, _LINKS
    )


def connected_components(
    links: DataFrame, store: Store, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its component, given materialized links (``node``, ``parent``).

    The root node itself has no output row. Iterations alternate pointer jumping and contraction, like the
    large-star and small-star operations of Kiveris et al. (2014). Links are only grouped by child, which avoids
    collecting all of a root's children in one group.
    """
    forest = store(_contract_within_partitions(links, links_per_task))
    while True:
        endpoints = forest.unionByName(
            forest.select(col("parent").alias("node")), allowMissingColumns=True
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("above"),
            count("parent").alias("n_parents"),
            count_if(col("parent").isNull()).alias("n_rows"),
        )
        unconverged = node_stats.where("n_parents > 1 OR n_parents > 0 AND n_rows > 0")
        unconverged = store(unconverged.selectExpr("node AS parent", "above", "n_rows"))
        if unconverged.isEmpty():
            return forest
        reparented = join_totals(forest, unconverged, ["parent"], "left")
        reparented = reparented.selectExpr(
            "node AS group", "node", "coalesce(above, parent) AS parent"
        )
        forest = store(
            map_groups(reparented, _contract_to_stars, _LINKS, links_per_task)
        )
