"""Running numpy code over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Takes the keys and the texts of a batch; yields lists of output columns.
BatchFunction = Callable[[pa.Array, pa.Array], Iterable[list]]


def map_texts(
    docs: DataFrame, key: str, text: str, make: Callable[[], BatchFunction], fields: str
) -> DataFrame:
    """Apply a function to the whole texts of ``docs``, without a shuffle.

    ``make`` is called once in each task, so that models are loaded there, and
    returns the function of a batch.  The result has the key column, then
    ``fields`` (a DDL string).  Only the two named columns are read.
    """
    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(fields).fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_batch = make()
        for batch in batches:
            for columns in of_batch(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names
                )

    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def lists_of(values: pa.Array, sizes) -> pa.ListArray:
    """A list column: row i has the next ``sizes[i]`` of ``values``."""
    bounds = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), values)


def binaries_of(data: bytes, sizes) -> pa.Array:
    """A binary column: row i has the next ``sizes[i]`` bytes of ``data``."""
    bounds = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=bounds[1:])
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data)]
    )


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
