"""Approximate nearest-neighbour search over countries, avoiding an all-pairs comparison.

Points are sorted along a Z-order curve and split into equal-sized blocks, and each block is
searched exactly. A single curve separates some nearby points, so candidates are generated from
several shifted curves and the nearest are kept. Blocks are split by row count rather than by
spatial extent, so dense or identical points cannot skew block sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import clamp
from panelbook.models.profiles import FEATURE_COLUMNS
from panelbook.operators.ordering import number_rows
from panelbook.operators.picking import top_k

_BITS_PER_AXIS = 20
# Grid extent in standard deviations from the mean. Rare outliers are clamped to the edge.
_COORDINATE_RANGE = 16.0
# Irrational shifts prevent the cell boundaries of different curves from aligning at any scale.
_SHIFT_STEPS = (2**0.5, 3**0.5, 5**0.5)


def _z_order_key(curve_index: Column) -> Column:
    key = F.lit(0)
    for feature, step in zip(FEATURE_COLUMNS, _SHIFT_STEPS, strict=True):
        clamped = clamp(F.col(feature), -_COORDINATE_RANGE, _COORDINATE_RANGE)
        normalized = (
            (clamped + _COORDINATE_RANGE) / (2 * _COORDINATE_RANGE)
            + ((curve_index + 1) * step) % 1
        ) / 2
        # Parsing the binary digits as octal inserts two zero bits between them for interleaving.
        spread_bits = F.conv(
            F.bin(F.floor(normalized * 2**_BITS_PER_AXIS)), 8, 10
        ).cast("bigint")
        key = key * 2 + spread_bits
    return key


def _find_nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("country_code")
    squared_distances = np.zeros((len(block), len(block)))
    for feature in FEATURE_COLUMNS:
        coordinates = block[feature].to_numpy()
        squared_distances += np.subtract.outer(coordinates, coordinates) ** 2
    np.fill_diagonal(squared_distances, np.inf)
    num_peers = min(k, len(block) - 1)
    peer_indices = np.argpartition(squared_distances, num_peers, axis=1)[
        :, :num_peers
    ].ravel()
    country_indices = np.repeat(np.arange(len(block)), num_peers)
    return pa.table(
        {
            "country_code": block["country_code"].take(country_indices),
            "peer_code": block["country_code"].take(peer_indices),
            "distance": np.sqrt(squared_distances[country_indices, peer_indices]),
        }
    )


def find_nearest_peers(
    features_df: DataFrame, k: int = 5, curves: int = 4, block_size: int = 256
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per country, ranked by exact distance.

    Increasing ``curves`` or ``block_size`` improves recall at proportional cost.
    """
    if block_size <= k:
        raise ValueError("block_size must exceed k, or a block cannot supply k peers.")

    def search_block(block: pa.Table) -> pa.Table:
        return _find_nearest_in_block(block, k)

    exploded_df = features_df.withColumn(
        "curve", F.explode(F.sequence(F.lit(0), F.lit(curves - 1)))
    )
    numbered_df = number_rows(
        exploded_df.withColumn("z_order", _z_order_key(F.col("curve"))),
        ["z_order", "country_code"],
        "place",
        within=["curve"],
        group_size="countries",
    )
    # Merge the remainder into the last full block so that no block is too small.
    last_block_id = F.greatest(F.floor(F.col("countries") / block_size) - 1, F.lit(0))
    block_id = F.least(F.floor((F.col("place") - 1) / block_size), last_block_id)
    candidates_df = (
        numbered_df.select(
            "curve", block_id.alias("block"), "country_code", *FEATURE_COLUMNS
        )
        .groupBy("curve", "block")
        .applyInArrow(
            search_block, "country_code string, peer_code string, distance double"
        )
        .repartition("country_code")
        .distinct()
    )
    nearest_df = top_k(
        candidates_df, [F.asc("distance"), F.asc("peer_code")], k, by=["country_code"]
    )
    return nearest_df.select("country_code", "position", "peer_code", "distance")
