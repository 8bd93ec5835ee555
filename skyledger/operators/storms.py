"""Detect storm systems as connected components of heavy rain across adjacent grid cells and days.

Edges span at most one day, so the graph is partitioned into blocks of a few days, each bounded by the grid size.
Each block is labelled in one task, and the much smaller set of cross-block edges is resolved recursively with
much longer blocks. Three passes cover decades of data, regardless of path length.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from skyledger.operators.observations import city_days
from skyledger.operators.spatial import city_cells
from skyledger.sources.scratch import materialize

HEAVY_RAIN_MM = 10.0

_BLOCK_DAYS = 8
_BLOCKS_PER_MERGE = 64
# Half of the 26 neighbour offsets in (day, latitude, longitude); edges are undirected, so the rest are redundant.
_FORWARD_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _node_id(day_offset: int = 0, lat_offset: int = 0, lon_offset: int = 0) -> str:
    """Return SQL for the cell-day ID at the given offset. Padding beyond the poles prevents collisions across days."""
    return f"((unix_date(obs_date) + {day_offset}L) * 183 + cell_lat + {91 + lat_offset}) * 360 + pmod(cell_lon + {lon_offset}, 360)"


def _label_block_components(links: pd.DataFrame) -> pd.DataFrame:
    """Label each node in a block with its component's minimum node ID, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[:, 0] != roots[:, 1]).any():
        np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame(
        {"node": nodes, "root": nodes[parent], "block": links["block"].iloc[0]}
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, its component's minimum node ID, given undirected edges between ``a`` and ``b``.

    ``block`` must identify groups of edges that fit in one task, with each node's edges in nearby blocks.
    """
    block_labels = links.groupBy("block").applyInPandas(
        _label_block_components, "node BIGINT, root BIGINT, block BIGINT"
    )
    block_labels = materialize(
        block_labels.withColumn(
            "least_root", F.min("root").over(Window.partitionBy("node"))
        )
    )
    labels = block_labels.selectExpr("node", "least_root AS root").distinct()
    cross_block_links = block_labels.where("root != least_root").selectExpr(
        "root AS a", "least_root AS b", f"block DIV {_BLOCKS_PER_MERGE} AS block"
    )
    if cross_block_links.isEmpty():
        return labels
    merged_roots = connected_components(cross_block_links.distinct()).selectExpr(
        "node AS root", "root AS merged"
    )
    return labels.join(merged_roots, "root", "left").selectExpr(
        "node", "coalesce(merged, root) AS root"
    )


def storm_systems(
    observations: DataFrame,
    locations: DataFrame,
    min_precipitation: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Return one row per storm system, keyed by its first cell-day, with duration, extent and peak precipitation."""
    heavy_rain_days = city_days(
        observations.where(col("precipitation") >= min_precipitation), ["precipitation"]
    )
    nodes = materialize(
        heavy_rain_days.where("precipitation IS NOT NULL")
        .join(city_cells(locations), "city")
        .groupBy("obs_date", "cell_lat", "cell_lon")
        .agg(F.max("precipitation").alias("precipitation"))
        .withColumn("node", expr(_node_id()))
    )
    candidate_links = nodes.selectExpr(
        "node AS a",
        f"explode(array({', '.join(_node_id(*offset) for offset in _FORWARD_OFFSETS)})) AS b",
        f"unix_date(obs_date) DIV {_BLOCK_DAYS} AS block",
    )
    links = candidate_links.join(nodes.selectExpr("node AS b"), "b", "left_semi")
    cells = (
        nodes.join(connected_components(links), "node", "left")
        .groupBy(coalesce("root", "node").alias("system"), "cell_lat", "cell_lon")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("n_days"),
            F.max("precipitation").alias("precipitation"),
        )
    )
    systems = cells.groupBy("system").agg(
        F.min(struct("start_date", "cell_lat", "cell_lon")).alias("first"),
        F.max("end_date").alias("end_date"),
        F.sum("n_days").alias("n_cell_days"),
        count("*").alias("n_cells"),
        F.max("precipitation").alias("peak_precipitation"),
    )
    return systems.select(
        "first.*", "end_date", "n_cell_days", "n_cells", "peak_precipitation"
    )
