"""Hamming-distance self-join of 64-bit fingerprints using anchor points (Afrati et al., "Fuzzy Joins Using MapReduce").

The anchors are the codewords of a covering code, so every value has a home anchor within the covering radius. Each
value is replicated to every anchor within that radius plus the distance threshold, which includes the home anchors of
all its neighbours. Each anchor then compares its residents (the values whose home it is) with all values sent to it.

A single code over all 64 bits would replicate each fingerprint ten thousand times for a distance of 3. Instead, the
bits are split into just enough blocks that near duplicates differ by at most one bit in some block, and each block
uses a Hamming code with covering radius 1. A distance of 3 then needs two blocks, 2 x 2^27 anchors and a replication
factor of 33, and two unrelated fingerprints are compared with a probability of one in four million.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from marketlens.llm.arrays import lengths_to_offsets, concat_ranges, iter_row_blocks
from marketlens.llm.workers import prepare_workers
from marketlens.operators.joins import skew_join
from marketlens.sources.scratch import Scratch

# To limit skew, an anchor with more fingerprints than this is split into tiles of about this many per side.
TILE_SIDE = 2048

_COVERING_RADIUS = 1
_BLOCK_THRESHOLD = 1
_PAIRS_PER_BATCH = 1 << 20


def build_covering_code(width: int) -> tuple[list[int], list[list[int]]]:
    """Build a code with covering radius 1 over `width` bits.

    Returns the parity-check masks and, for each syndrome, the XOR masks that map a value to its nearby anchors. The
    first XOR mask of each syndrome gives the home anchor.
    """
    num_checks = (width + 1).bit_length() - 1
    syndromes = [(bit + 1) % (1 << num_checks) for bit in range(width)]
    parity_masks = [
        sum(1 << bit for bit in range(width) if syndromes[bit] >> check & 1)
        for check in range(num_checks)
    ]
    flip_masks = [[] for _ in range(1 << num_checks)]
    for num_flips in range(_COVERING_RADIUS + _BLOCK_THRESHOLD + 1):
        for bits in combinations(range(width), num_flips):
            flip_masks[reduce(xor, (syndromes[bit] for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return parity_masks, flip_masks


def _explode_to_anchors(df: DataFrame, width: int) -> DataFrame:
    """Explode each row into one row per `anchor` in range of its `value`, flagging the home anchor in `home`."""
    parity_masks, flip_masks = build_covering_code(width)
    value = col("value")
    syndrome = sum(
        bit_count(value.bitwiseAND(mask)) % 2 * (1 << check)
        for check, mask in enumerate(parity_masks)
    )
    flip_lookup = array(
        *(
            expr(f"CAST(array({', '.join(map(str, row))}) AS array<bigint>)")
            for row in flip_masks
        )
    )
    exploded = df.select("*", posexplode(flip_lookup[syndrome]).alias("nth", "move"))
    return exploded.select(
        *df.columns,
        value.bitwiseXOR(exploded.move).alias("anchor"),
        (exploded.nth == 0).alias("home"),
    )


def _find_hot_anchors(df: DataFrame, width: int, tile_side: int) -> DataFrame:
    """Return the anchors that need tiling, with their grid size: `rows` for residents and `columns` for all replicas.

    Only a few hundred distinct values map to an anchor, so rare values cannot cause skew and only frequent ones are
    exploded.
    """
    frequent_values = (
        df.groupBy("block", "value").count().filter(col("count") > tile_side // 512)
    )
    resident_count = when(col("home"), col("count")).otherwise(0)
    grid_sizes = (
        _explode_to_anchors(frequent_values, width)
        .groupBy("block", "anchor")
        .agg(
            greatest(ceil(F.sum(resident_count) / tile_side), lit(1)).alias("rows"),
            ceil(F.sum("count") / tile_side).alias("columns"),
        )
    )
    return grid_sizes.filter(col("columns") > 1)


def _assign_tiles() -> tuple[Column, Column]:
    """Return expressions for the tiles a replica is assigned to, and for whether it is a resident of `tile`.

    Every replica is sent to all tiles in one grid column, and a resident also to all tiles in one grid row, so each
    resident-replica pair is compared in one tile.
    """
    num_rows = coalesce("rows", lit(1))
    num_cols = coalesce("columns", lit(1))
    is_home = col("home")
    row_start = pmod(F.hash("fingerprint"), num_rows) * num_cols
    column_tiles = sequence(
        pmod(xxhash64("fingerprint"), num_cols), num_rows * num_cols - 1, num_cols
    )
    row_and_column_tiles = array_union(
        column_tiles, sequence(row_start, row_start + num_cols - 1)
    )
    tiles = when(is_home & (num_cols > 1), row_and_column_tiles).otherwise(column_tiles)
    return tiles, is_home & col("tile").between(row_start, row_start + num_cols - 1)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (`left`, `right`) node pair and return the new roots. A root is its set's lowest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _compute_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each resident with the higher fingerprints in its cell and return one edge per non-root node.

    The batch must contain only complete cells.
    """
    cell_ids, fingerprints, is_resident = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    unique_values, nodes = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(unique_values))
    residents = np.flatnonzero(is_resident)
    pair_counts = (
        np.searchsorted(cell_ids, cell_ids[residents], "right") - residents - 1
    )
    for block in iter_row_blocks(lengths_to_offsets(pair_counts), _PAIRS_PER_BATCH):
        left = np.repeat(residents[block], pair_counts[block])
        right = concat_ranges(residents[block] + 1, pair_counts[block])
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_sets(roots, nodes[left[is_match]], nodes[right[is_match]])
    is_non_root = roots != np.arange(len(unique_values))
    return pa.record_batch(
        {"node": unique_values[is_non_root], "root": unique_values[roots[is_non_root]]}
    )


def _compare_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cell_ids = rows["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cell_ids, cell_ids[-1]))
        yield _compute_spanning_edges(rows[:last_cell_start], max_distance)
        pending = [rows[last_cell_start:]]
    for rows in pending:
        yield _compute_spanning_edges(rows, max_distance)


def find_near_duplicate_edges(
    distinct_df: DataFrame,
    max_distance: int,
    scratch: Scratch,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges between `fingerprint` values with the same connected components as all pairs within `max_distance`.

    Each task emits a spanning forest of the pairs it finds, so the number of edges for a dense cluster is linear
    rather than quadratic in its size.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    prepare_workers(distinct_df.sparkSession)
    num_blocks = max_distance // (_BLOCK_THRESHOLD + 1) + 1
    width = min(64 // num_blocks, 63)
    block_cols = [
        shiftrightunsigned("fingerprint", block * width).bitwiseAND((1 << width) - 1)
        for block in range(num_blocks)
    ]
    block_values = distinct_df.select(
        "fingerprint", posexplode(array(*block_cols)).alias("block", "value")
    )
    hot_anchors = scratch.keep(_find_hot_anchors(block_values, width, tile_side))
    replicas = skew_join(
        _explode_to_anchors(block_values, width),
        hot_anchors,
        ["block", "anchor"],
        "left",
        spread_by=["fingerprint"],
    )
    tiles, is_resident = _assign_tiles()
    # A hash collision merges two cells, which adds comparisons but no false edges.
    cell_id = xxhash64("block", "anchor", "tile").alias("cell")
    cells = replicas.withColumn("tile", explode(tiles)).select(
        cell_id, "fingerprint", is_resident.alias("resident")
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return sorted_cells.mapInArrow(
        partial(_compare_cells, max_distance=max_distance), "node bigint, root bigint"
    )
