"""Running Python on the Arrow batches of each partition, for the work that Spark has no functions for."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sharetrail.runtime import ship_package

Batches = Iterator[pa.RecordBatch]
Columns = Iterator[Sequence[Any]]


def map_batches(
    rows: DataFrame, schema: str, task: Callable[..., Columns], *arguments: Any
) -> DataFrame:
    """Run ``task(batches, *arguments)`` on every partition. It yields lists or arrays, one per column of ``schema``."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in task((batch for batch in batches if batch.num_rows), *arguments):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.record_batch(arrays, fields)
        # Spark keeps the worker for later tasks, and Arrow would keep all the memory that this one has used.
        pa.default_memory_pool().release_unused()

    run.__name__ = task.__name__
    return rows.mapInArrow(run, struct)
