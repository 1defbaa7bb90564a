"""Column functions that run Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def per_value(make: Callable[[], Callable], returns: str, arrow_type: pa.DataType) -> Callable[..., Column]:
    """A column function for `make()`, which is called once per task and maps one value.

    `returns` and `arrow_type` name the same type, for Spark and for Arrow. Values arrive as
    Python objects, NULL as None. The other columns of a row never leave the JVM.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for batch in batches:
            yield pa.array((one(value.as_py()) for value in batch), type=arrow_type)

    return F.arrow_udf(run, returns)
