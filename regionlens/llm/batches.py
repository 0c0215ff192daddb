"""Whole-text work inside Spark tasks: Arrow batches in, extra columns out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text handled at one time, so a task's memory does not follow the batch size.
CHUNK_BYTES = 4 << 20


def add_text_columns(
    df: DataFrame, function: Callable[[list[bytes]], dict], schema: str, text: str = "text"
) -> DataFrame:
    """Append what ``function`` computes from whole UTF-8 texts.

    ``function`` takes the texts of some rows (a null text is empty) and
    returns one sequence per column of ``schema``.  The text column is dropped
    and every other column passes through; one that has the name of a new
    column is replaced.
    """
    new = StructType.fromDDL(schema)
    taken = {text.lower(), *(name.lower() for name in new.names)}
    passed = [name for name in df.columns if name.lower() not in taken]
    fields = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                found = function(texts(batch, text))
                columns = [batch.column(batch.schema.get_field_index(name)) for name in passed]
                columns += [pa.array(found[f.name], type=f.type) for f in fields]
                yield pa.RecordBatch.from_arrays(columns, names=passed + new.names)

    out = StructType([df.schema[name] for name in passed] + new.fields)
    return df.select(*[df[f"`{name}`"] for name in passed], df[f"`{text}`"]).mapInArrow(run, out)


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8, null as empty."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
    return [value or b"" for value in values.to_pylist()]


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``limit`` bytes of text, one row at least."""
    lengths = pc.binary_length(batch.column(batch.schema.get_field_index(column))).to_pylist()
    start = held = 0
    for row, length in enumerate(lengths):
        if held and held + (length or 0) > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], key: Callable) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by group.

    ``key`` gives an array of group keys for a table.  Rows of the last group
    of a batch wait for the next one.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = key(batch)
        last = len(keys) - int((keys[::-1] != keys[-1]).argmax()) if (keys != keys[-1]).any() else 0
        if waiting and key(waiting[-1])[-1] != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)
