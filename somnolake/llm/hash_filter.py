"""A Bloom filter of 64-bit hashes, built with Spark and queried with NumPy. Its size is bounded for any input."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 2**21
# Hash bits from CELL_SHIFT up select a 64-bit cell. The six bits at each of BIT_SHIFTS select a bit in that cell.
CELL_SHIFT = 24
BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter with no false negatives and about 1 in 3,000 false positives for up to ``MAX_CELLS`` hashes."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "HashFilter":
        """Build a filter from a single-column DataFrame of hashes."""
        cells = np.zeros(
            min(2 ** (8 * hashes.count()).bit_length(), MAX_CELLS), np.int64
        )
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        cell_index = F.expr(
            f"shiftrightunsigned(hash, {CELL_SHIFT}) & {len(cells) - 1}"
        )
        nonzero_cells = (
            hashes.toDF("hash")
            .groupBy(cell_index)
            .agg(F.bit_or(F.expr(bitmask)))
            .toArrow()
        )
        cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        return cls(cells.view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        cells = self.cells[(hashes >> CELL_SHIFT & len(self.cells) - 1).view(np.int64)]
        mask = cells != 0
        cells, hashes = cells[mask], hashes[mask]
        mask[mask] = np.logical_and.reduce(
            [cells >> (hashes >> shift & 63) & 1 for shift in BIT_SHIFTS]
        )
        return mask
