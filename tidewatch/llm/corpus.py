"""What the corpus operators share: word counting, Arrow rows and tables kept between steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import new_work_path

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    What several later steps read is then computed once, and a lost executor costs no recomputation.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_rows(batches: Iterator[pa.RecordBatch], *columns: str, rows: int = 512) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values, turned into objects a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield from zip(*(part.column(c).to_pylist() for c in columns), strict=True)
        # Workers live on; what a batch took is given back to the system.
        pa.default_memory_pool().release_unused()


class ArrowSink:
    """Gathers output rows as columns and hands them out as batches of a bounded size."""

    def __init__(self, schema: pa.Schema, max_bytes: int = 16_000_000):
        self.schema, self.max_bytes = schema, max_bytes
        self.columns: list[list] = [[] for _ in schema]
        self.held = 0

    def add(self, *values, size: int = 100) -> None:
        for column, value in zip(self.columns, values, strict=True):
            column.append(value)
        self.held += size

    def full(self) -> bool:
        return self.held >= self.max_bytes

    def take(self) -> pa.RecordBatch:
        arrays = [pa.array(c, type=f.type) for c, f in zip(self.columns, self.schema, strict=True)]
        self.columns, self.held = [[] for _ in self.schema], 0
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column (in any case of letters)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
