"""Helpers for running NumPy on batches of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so Spark's batches are processed in slices of this size.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray], dtype: type = np.int64) -> Ragged:
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]), np.cumsum([0, *map(len, rows)])
        )

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> Ragged:
        offsets = list_array.offsets.to_numpy().astype(np.int64)
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def room(self) -> np.ndarray:
        """Return, for each value, the number of values remaining in its row, including itself."""
        return np.repeat(self.offsets[1:], self.sizes()) - np.arange(len(self.values))

    def locate(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map indices into ``values`` to row indices and positions within those rows."""
        row_indices = np.searchsorted(self.offsets, flat_indices, "right") - 1
        return row_indices, flat_indices - self.offsets[row_indices]

    def reduce(self, ufunc: np.ufunc, flat_values: np.ndarray) -> np.ndarray:
        """Reduce an array aligned with ``values`` to one integer per row, such as a sum or max. Empty rows give 0."""
        is_nonempty = self.sizes() > 0
        result = np.zeros(len(is_nonempty), np.int64)
        result[is_nonempty] = ufunc.reduceat(
            flat_values, self.offsets[:-1][is_nonempty], dtype=np.int64
        )
        return result

    def total(self, flat_values: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, flat_values)


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def make_struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def _chunk_slices(texts: pa.Array) -> list[slice]:
    end_offsets = np.cumsum(to_numpy(pc.binary_length(texts)), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF of ``return_type`` to a non-null text column and any extra columns."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[chunk] for array in arrays))
                for chunk in _chunk_slices(arrays[0])
            ]
        )

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        text_col, *extra_cols
    )


def flat_map_texts(
    rows: DataFrame,
    func: Callable[..., tuple[np.ndarray, Sequence[Any]]],
    columns: str,
    key: Column,
    text_col: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Map each text to zero or more rows, each tagged with the source text's ``key``.

    ``func`` returns the source text index of each output row, and one array per field in the ``columns`` DDL schema.
    """
    input_df = rows.select(
        key.alias("key"),
        *(
            column.alias(f"input{n}")
            for n, column in enumerate([text_col, *extra_cols])
        ),
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(batch.column(1)):
                keys, *args = batch[chunk].columns
                source_indices, output_arrays = func(*args)
                yield pa.record_batch(
                    [keys.take(source_indices), *output_arrays], schema=arrow_schema
                )

    return input_df.mapInArrow(process_partition, schema)
