"""Reading conversations turn by turn, however long they are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_turn_order(turns: DataFrame, conv_col: str, turn_col: str, *ties: str) -> DataFrame:
    """Each conversation's rows in one partition, one after the other by turn, nulls first.

    Rows of one turn follow the columns ``ties``. Spark sorts on disk where it must, so a task can
    stream through a conversation that does not fit in memory.
    """
    order = [F.col(f"`{c}`").asc_nulls_first() for c in (conv_col, turn_col, *ties)]
    return turns.repartition(F.col(f"`{conv_col}`")).sortWithinPartitions(*order)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one at a time."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of ``size`` rows at most."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()
