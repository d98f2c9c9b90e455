"""Shared plumbing of the text operators: sliced Python maps and written steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.session import work_dir


def map_slices(frame: DataFrame, function: Callable[..., dict[str, list]], schema: str,
               rows: int = 256) -> DataFrame:
    """Apply ``function`` to at most ``rows`` rows at a time, inside the tasks.

    The function gets one keyword argument per column of ``frame``, each a list, and
    returns the columns of ``schema`` as lists.  Small slices keep a Python worker's
    memory at a few texts, whatever the size of Spark's Arrow batches.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                result = function(**batch.slice(start, rows).to_pydict())
                yield pa.RecordBatch.from_pydict(result, schema=arrow_schema)

    return frame.mapInArrow(run, schema)


def written(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared checkpoint folder and read it back.

    The rows are computed once, lineage ends there, and a lost executor costs a reread.
    """
    path = f"{work_dir(frame.sparkSession, job)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
