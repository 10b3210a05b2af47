"""A keyed permutation of an integer range of size ``n_rows * n_cols``, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def permute(
    value: Column, n_rows: Column, n_cols: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed permutation, or its inverse, to an integer in ``[0, n_rows * n_cols)``.

    This is a Feistel network over the value's two grid coordinates (Black and Rogaway, "Ciphers with arbitrary
    finite domains", 2002). Each round adds a SHA-256 of the key and one coordinate to the other, modulo its size,
    so the result stays in range. The arguments are re-evaluated in every round, so pass precomputed values.
    """
    sign = -1 if inverse else 1
    rounds = (
        F.sequence(F.lit(ROUNDS - 1), F.lit(0))
        if inverse
        else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    )

    def shift_coord(
        coord: Column, other_coord: Column, modulus: Column, round_index: Column
    ) -> Column:
        digest = F.sha2(
            F.concat_ws(":", key, n_rows, n_cols, round_index, other_coord), 256
        )
        return F.pmod(
            coord + sign * F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"),
            modulus,
        )

    def make_cell(row: Column, column: Column) -> Column:
        return F.struct(
            row.cast("long").alias("row"), column.cast("long").alias("column")
        )

    def apply_round(cell: Column, round_index: Column) -> Column:
        row_shifted = make_cell(
            shift_coord(cell["row"], cell["column"], n_rows, round_index),
            cell["column"],
        )
        column_shifted = make_cell(
            cell["row"], shift_coord(cell["column"], cell["row"], n_cols, round_index)
        )
        return F.when(round_index % 2 == 0, row_shifted).otherwise(column_shifted)

    initial_cell = make_cell(integer_divide(value, n_cols), value % n_cols)
    return F.aggregate(
        rounds,
        initial_cell,
        apply_round,
        lambda cell: cell["row"] * n_cols + cell["column"],
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, without the precision loss of floating-point division."""
    return F.call_function("div", dividend, F.lit(divisor))
