"""Cast text cells to typed columns and report the cells that fail validation. Missing values are always valid."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, length, lit, struct, when

from skymart.functions import cells
from skymart.functions.cells import is_missing_or_matches
from skymart.functions.text import names_where
from skymart.functions.times import nullify_invalid_time

CellFn = Callable[[Column], Column]


@dataclass(frozen=True)
class CellType:
    """Conversion and validation rules for a column.

    ``convert`` casts a valid cell, ``fits`` checks validity and ``fault`` returns the rejection reason for an invalid
    cell. If ``fits`` is None, every cell is valid.
    """

    convert: CellFn
    fits: CellFn | None = None
    fault: CellFn | None = None


CellTypes = Mapping[str, CellType]

INTEGER = CellType(
    cells.to_int,
    lambda cell: is_missing_or_matches(cell, cells.INT),
    lambda cell: when(
        is_missing_or_matches(cell, cells.NUMBER), "out_of_range"
    ).otherwise("not_a_number"),
)
FLAG = CellType(
    cells.to_flag,
    lambda cell: is_missing_or_matches(cell, cells.FLAG),
    lambda cell: lit("not_a_flag"),
)
CLOCK_TIME = CellType(nullify_invalid_time)


def bounded_text(max_length: int) -> CellType:
    return CellType(
        cells.null_if_missing,
        lambda cell: length(cell) <= max_length,
        lambda cell: lit("too_long"),
    )


def all_cells_valid(cell_types: CellTypes) -> Column:
    """Return whether every cell in the row is valid. ``least`` skips the null results produced by null cells."""
    return least(
        lit(True),
        *(
            cell_type.fits(col(name))
            for name, cell_type in cell_types.items()
            if cell_type.fits
        ),
    )


def invalid_column_names(cell_types: CellTypes) -> Column:
    """Return the comma-separated names of the columns that fail validation."""
    return names_where(
        {
            name: ~cell_type.fits(col(name))
            for name, cell_type in cell_types.items()
            if cell_type.fits
        }
    )


def convert_cells(df: DataFrame, cell_types: CellTypes) -> DataFrame:
    """Convert the columns to their target types. All cells must be valid."""
    return df.withColumns(
        {name: cell_type.convert(col(name)) for name, cell_type in cell_types.items()}
    )


def conform_types(df: DataFrame, cell_types: CellTypes) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, converted to their target types, and unchanged invalid rows."""
    is_valid = all_cells_valid(cell_types)
    return convert_cells(df.where(is_valid), cell_types), df.where(~is_valid)


def list_invalid_cells(
    df: DataFrame, cell_types: CellTypes, keys: Sequence[str]
) -> DataFrame:
    """Return one row per invalid cell, with its row's ``keys``, ``column_name``, ``raw_value`` and ``reason``."""

    def validate_cell(name: str, cell_type: CellType) -> Column:
        cell = col(name)
        reason = when(~cell_type.fits(cell), cell_type.fault(cell))
        return struct(
            lit(name).alias("column_name"),
            cell.alias("raw_value"),
            reason.alias("reason"),
        )

    results = array(
        *(
            validate_cell(name, cell_type)
            for name, cell_type in cell_types.items()
            if cell_type.fits
        )
    )
    return df.select(
        *keys, inline(F.filter(results, lambda result: result["reason"].isNotNull()))
    )
