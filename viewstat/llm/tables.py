"""Adding columns that numpy works out from batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from viewstat.llm.arrays import slices


def add_columns(
    table: DataFrame,
    column: str,
    added: str,
    work: Callable[[pa.RecordBatch], list[pa.Array]],
    without: tuple[str, ...] = (),
    rows: int = 1 << 30,
) -> DataFrame:
    """``table`` with the columns ``added`` (a schema in SQL), which ``work`` gives for each batch.

    Batches hold a few megabytes of the text ``column``, or one row, and at most
    ``rows`` rows. Columns of ``table`` that have an added name are replaced, as
    ``withColumn`` does; those in ``without`` are read but not returned.
    """
    fields = T._parse_datatype_string(added).fields
    table = table.drop(*[f.name for f in fields if f.name != column])
    gone = {*without, *(f.name for f in fields)}
    kept = [f for f in table.schema.fields if f.name not in gone]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                new = work(part)
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + new, names + [f.name for f in fields])

    return table.mapInArrow(run, T.StructType(kept + fields))
