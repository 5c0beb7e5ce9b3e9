"""Text columns handed to Python functions in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

ROWS = 1024


def map_texts(df: DataFrame, column: str, fields: str, function: Callable[[list], list], rows: int = ROWS) -> DataFrame:
    """``df`` without ``column``, plus the columns ``fields`` computed from it.

    ``function`` gets a list of at most ``rows`` texts (NULL as an empty string)
    and returns one tuple of field values for each. A column of ``df`` that has
    the name of a result field is replaced. Rows never move.
    """
    added = _parse_datatype_string(fields)
    kept = [f for f in df.schema.fields if f.name != column and f.name not in added.names]
    schema = StructType([*kept, *added.fields])
    arrow = to_arrow_schema(added)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                texts = batch.column(batch.num_columns - 1).to_pylist()
                values = list(zip(*function([t or "" for t in texts]), strict=True))
                arrays = [pa.array(v, type=f.type) for v, f in zip(values, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=[*names, *added.names])

    return df.select(*(df[f"`{n}`"] for n in names), df[column]).mapInArrow(run, schema)
