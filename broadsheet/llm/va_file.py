"""A vector-approximation file (Weber, Schek and Blott, 1998) for exact nearest-centroid search.

Each dimension is quantized into a few cells, and a vector is approximated by its cell indices and
squared norm. With x and c centered on a common origin,

    distance(x, c) = |x|^2 + sum over the dimensions of (c^2 - 2cx)

and within a cell each term is bounded by its values at the cell's endpoints. A lookup table of these
gives lower and upper bounds on the distance to every centroid. A centroid whose lower bound exceeds
another's upper bound is pruned, so the full vector is needed only where the bounds overlap.
All arithmetic uses integers, so bounds and ties are exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from broadsheet.session import materialize_to_parquet

BITS_PER_DIMENSION = 6

# Fraction of a dimension's values assigned to each of its two outermost cells.
TAIL_FRACTION = 0.001

ROW = "vec_id long, cells binary, norm long, vector binary"


class QuantizationGrid(NamedTuple):
    """An ``origin`` and the cell boundaries (``marks``) of each dimension. Cells are half-open intervals."""

    origin: np.ndarray
    marks: np.ndarray

    @property
    def bits(self) -> int:
        return (self.marks.shape[1] - 2).bit_length()

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell index of each component of ``vectors``, which must be centered on the origin."""
        cell_indices = [
            np.searchsorted(boundaries[1:-1], values, side="right")
            for boundaries, values in zip(self.marks, vectors.T)
        ]
        return np.column_stack(cell_indices).astype(np.uint8)


def fit_grid(
    sample: np.ndarray, min_value: int, max_value: int, bits: int = BITS_PER_DIMENSION
) -> QuantizationGrid:
    """Fit equal-width cells to the bulk of ``sample``, with outer cells extending to the global min and max.

    The sample affects only how tight the distance bounds are. They are valid for every vector.
    """
    if not 2 <= bits <= 8:
        raise ValueError("bits must be from 2 to 8")
    if 4 * sample.shape[1] * (max_value - min_value + 1) ** 2 >= 2**63:
        raise ValueError(
            f"distances between components from {min_value} to {max_value} do not fit in 64 bits"
        )
    low, origin, high = np.quantile(
        sample, [TAIL_FRACTION, 0.5, 1 - TAIL_FRACTION], axis=0, method="nearest"
    )
    num_inner_cells = 2**bits - 2
    inner_boundaries = (
        low[:, None]
        + (high + 1 - low)[:, None] * np.arange(num_inner_cells + 1) // num_inner_cells
    )
    boundaries = np.column_stack(
        [
            np.full(len(origin), min_value),
            inner_boundaries,
            np.full(len(origin), max_value + 1),
        ]
    )
    return QuantizationGrid(origin, boundaries - origin[:, None])


def write_approximations(vectors: DataFrame, grid: QuantizationGrid) -> DataFrame:
    """Write each ``vec_id`` with its bit-packed cells, squared norm and full vector, so fetches need no shuffle."""

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centered = (
                batch["vector"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(grid.origin))
                - grid.origin
            )
            cells = grid.cells_of(centered)
            bit_planes = np.hstack(
                [np.packbits(cells >> bit & 1, axis=1) for bit in range(grid.bits)]
            )
            columns = [
                _as_binary(bit_planes),
                (centered * centered).sum(axis=1),
                _as_binary(centered.astype("<i4")),
            ]
            yield pa.record_batch(
                [batch["vec_id"], *columns], ["vec_id", "cells", "norm", "vector"]
            )

    return materialize_to_parquet(
        vectors.select("vec_id", "vector").mapInArrow(quantize_batches, ROW)
    )


def _as_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _as_matrix(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    rows = column.cast(pa.binary(width * np.dtype(dtype).itemsize))
    values = np.frombuffer(rows.buffers()[1], dtype, (rows.offset + len(rows)) * width)
    return values.reshape(-1, width)[rows.offset :]


class ApproximationBlock:
    """A batch of VA-file rows within a task. Cells are unpacked eagerly; full vectors are decoded on demand."""

    def __init__(self, rows: pa.RecordBatch, grid: QuantizationGrid):
        self.rows = rows
        self._dimensions = len(grid.origin)
        packed = _as_matrix(rows["cells"], "u1", grid.bits * -(-self._dimensions // 8))
        bit_planes = (
            np.unpackbits(plane, axis=1, count=self._dimensions)
            for plane in np.hsplit(packed, grid.bits)
        )
        self.cells = sum(plane << bit for bit, plane in enumerate(bit_planes))
        self.norms = rows["norm"].to_numpy()

    def fetch(self, indices: np.ndarray) -> np.ndarray:
        """Return the full vectors at ``indices``, centered on the grid origin."""
        return _as_matrix(
            self.rows["vector"].take(indices), "<i4", self._dimensions
        ).astype(np.int64)


class CentroidLookupTables:
    """Precomputed distance-bound lookup tables for a set of centroids."""

    def __init__(self, grid: QuantizationGrid, centroids: np.ndarray):
        self._centroids = centroids - grid.origin
        by_dimension = self._centroids.T[:, None, :]
        endpoints = (grid.marks[:, :-1], grid.marks[:, 1:] - 1)
        terms = [
            by_dimension * (by_dimension - 2 * endpoint[:, :, None])
            for endpoint in endpoints
        ]
        self._tables = np.concatenate([np.minimum(*terms), np.maximum(*terms)], axis=2)

    def intervals(self, block: ApproximationBlock) -> list[np.ndarray]:
        """Return lower and upper bounds on the distance from each vector to each centroid."""
        bounds = np.repeat(block.norms[:, None], self._tables.shape[2], axis=1)
        for table, cells in zip(self._tables, block.cells.T):
            bounds += table.take(cells, axis=0)
        return np.hsplit(bounds, 2)

    def candidates(self, block: ApproximationBlock) -> np.ndarray:
        """Return a mask of each vector's candidate centroids. A single remaining candidate is the nearest."""
        lower_bounds, upper_bounds = self.intervals(block)
        return lower_bounds <= upper_bounds.min(axis=1, keepdims=True)

    def nearest(
        self, vectors: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest candidate and exact squared distance. Ties go to the lowest index."""
        distances = np.full(candidates.shape, np.iinfo(np.int64).max)
        for index, centroid in enumerate(self._centroids):
            diffs = vectors[candidates[:, index]] - centroid
            distances[candidates[:, index], index] = np.einsum("ij,ij->i", diffs, diffs)
        return distances.argmin(axis=1), distances.min(axis=1)
