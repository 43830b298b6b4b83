"""Running a per-text function over a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

ROWS_AT_ONCE = 256


def map_batches(docs: DataFrame, id_col: str, text_col: str, make: Callable[[], Callable[[list[str]], Sequence]],
                schema: str) -> DataFrame:
    """One row per row of ``docs``: its id and what a function says about its whole text.

    ``make`` runs once per task and returns the function, so that models and
    tables are loaded once; the function gets some hundred texts and returns a
    sequence of values for each column that ``schema`` names.  A null text is
    passed as empty.  Only the two columns are read, so further columns of
    ``docs`` cannot clash with the results.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    out = StructType([rows.schema[0], *_parse_datatype_string(schema).fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                arrays = [pa.array(v, f.type) for v, f in zip(of(batch.column(1).to_pylist()), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow[0].type), *arrays], schema=arrow)

    return rows.mapInArrow(run, out)


def map_texts(docs: DataFrame, id_col: str, text_col: str, make: Callable[[], Callable[[str], tuple]],
              schema: str) -> DataFrame:
    """As :func:`map_batches`, with a function that gets one text and returns one row's values."""

    def for_batch() -> Callable[[list[str]], Sequence]:
        of = make()
        return lambda texts: list(zip(*map(of, texts)))

    return map_batches(docs, id_col, text_col, for_batch, schema)
