"""Raw accident CSV: landing a DataFrame as CSV, and reading landed files.

Landing writes a header CSV folder that reads back to the same strings: fields
holding a comma, quote or line break are quoted, inner quotes doubled, nothing
trimmed, NULL and ``''`` both written as an empty field.

Landed files may order their columns differently or leave some out.  Spark's CSV
reader gives their records by position, and a pass over its Arrow batches takes the
fields by each file's own header.  A file is read by one task, in order, so nothing
is shuffled; it is the same plan in batch and in a stream.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.functions.paths import scanned_path
from aerostar.schemas import RAW_COLUMNS
from aerostar.session import qualified, skipped_names

# A UTF-8 byte-order mark some tools put before the first header name.
BYTE_ORDER_MARK = "\ufeff"

# The per-partition pass below runs in Python workers; shipping this module by
# value lets it run whether or not the package is installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType(), False), T.StructField("record_no", T.IntegerType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
)


def csv_options(multi_line: bool = True) -> dict[str, str]:
    """Reader options for the landed CSV dialect."""
    return {
        "header": "false",
        "multiLine": "true" if multi_line else "false",
        "escape": '"',
        "quote": '"',
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


# Records per landed file.  A multi-line CSV file is read by one task, so files
# are capped to keep the read back parallel.
MAX_RECORDS_PER_FILE = 250_000


def land_raw_csv(
    df: DataFrame, path: str, mode: str = "overwrite", max_records_per_file: int = MAX_RECORDS_PER_FILE
) -> None:
    """Write ``df`` as a header CSV folder, replacing it, keeping every column and no index."""
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", str(max_records_per_file))
        .option("header", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("lineSep", "\n")
        .csv(path)
    )


def read_raw_csv(
    spark: SparkSession, path: str, columns: tuple[str, ...] = RAW_COLUMNS, multi_line: bool = True
) -> DataFrame:
    """Read a header CSV folder written by :func:`land_raw_csv` as all-string columns.

    ``multi_line`` keeps quoted line breaks; it makes each file one task, so
    land many files, or switch it off for sources without embedded newlines.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    opts = csv_options(multi_line)
    opts["header"] = "true"
    return spark.read.schema(schema).options(**opts).csv(path)


def _stripped(columns: list[pa.Array], end: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
    """Take the CR of a CRLF off each record's last field; also returns which records are no blank line.

    Records end at LF for the reader.  A CR in front of it belongs to the line end, unless it
    stands inside quotes.  ``end`` has the last two characters of each record without its line end.
    """
    quoted_end = pc.equal(end, '\r"').to_numpy(zero_copy_only=False)
    empty_end = pc.ends_with(end, ",")
    nothing_behind = np.ones(len(quoted_end), bool)
    real = np.ones(len(quoted_end), bool)
    columns = list(columns)
    for i in range(len(columns) - 1, -1, -1):
        present = columns[i].is_valid().to_numpy(zero_copy_only=False)
        last = nothing_behind & present & ~quoted_end
        nothing_behind &= ~present
        if last.any():
            alone = pc.equal(columns[i], "\r")
            with_cr = pc.if_else(empty_end, alone, pc.ends_with(columns[i], "\r"))
            last &= with_cr.fill_null(False).to_numpy(zero_copy_only=False)
        if last.any():
            cut = pc.if_else(pa.array(last), pc.utf8_slice_codeunits(columns[i], 0, -1), columns[i])
            columns[i] = pc.if_else(pc.equal(cut, ""), pa.scalar(None, pa.string()), cut)
            if i == 0:
                real = ~(last & columns[0].is_null().to_numpy(zero_copy_only=False))
    return columns, real


def _map_by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each file's records and take their fields by the file's own header.

    A file is read by one task and in order, so its first record is its header.  Fields
    stay in their Arrow buffers; Python looks at file boundaries and headers only.
    """
    current, places, seen = None, [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        fields, real = _stripped(batch.columns[2:], batch.column(1))
        rows = pa.array(np.flatnonzero(real))
        paths, fields = batch.column(0).take(rows), [f.take(rows) for f in fields]
        changed = pc.not_equal(paths.slice(1), paths.slice(0, max(len(paths) - 1, 0)))
        cuts = [0, *(np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1).tolist(), len(paths)]
        for start, stop in zip(cuts, cuts[1:]):
            if start < stop and paths[start].as_py() != current:
                current, seen = paths[start].as_py(), 0
                header = [f[start].as_py() for f in fields]
                if header[-1] is not None:
                    raise ValueError(f"{current}: its header has more than {len(header) - 1} fields")
                header[0] = header[0] and header[0].removeprefix(BYTE_ORDER_MARK)
                places = [header.index(c) if c in header else None for c in RAW_COLUMNS]
                start += 1
            n = stop - start
            values = [pa.nulls(n, pa.string()) if i is None else fields[i].slice(start, n) for i in places]
            number = pa.array(np.arange(seen + 1, seen + 1 + n, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(current, pa.string()), n), number, *values], RECORD_SCHEMA.names)
            seen += n


def positional(reader, path: str, n_fields: int) -> DataFrame:
    """Every record under ``path`` by position, headers too, with the path of its file.

    ``reader`` reads a table or a stream.  There is one field more than ``n_fields``, so that
    each record is shorter than the schema; Spark then gives its raw text as well, whose
    ``end`` tells whether the last field is empty or ends inside quotes.
    """
    fields = [f"field_{i}" for i in range(n_fields + 1)]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*fields, "raw"]])
    options = csv_options() | {"lineSep": "\n", "columnNameOfCorruptRecord": "raw", "recursiveFileLookup": "true"}
    end = F.coalesce(F.right("raw", F.lit(2)), F.lit("")).alias("end")
    return reader.schema(schema).options(**options).csv(path).select(
        scanned_path().alias("file_path"), end, *fields
    )


def most_fields(spark: SparkSession, path: str) -> int:
    """The number of fields in the longest header under ``path``, or a little more.

    One pass of Spark's reader that only finds where records end; it counts commas, those in
    quoted names too.
    """
    schema = "field string, raw string"
    options = csv_options() | {"lineSep": "\n", "columnNameOfCorruptRecord": "raw", "recursiveFileLookup": "true"}
    record = F.coalesce("raw", "field", F.lit(""))
    commas = F.length(record) - F.length(F.replace(record, F.lit(",")))
    # A file is read in order by one task.  Row number and commas in one number: the smallest is the header's.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    place = F.shiftleft(row, 20) + F.least(commas, F.lit((1 << 20) - 1))
    headers = spark.read.schema(schema).options(**options).csv(path).select(F.col("_metadata.file_path").alias("of"), place.alias("place"))
    first = headers.groupBy("of").agg(F.min("place").alias("place"))
    return (first.agg(F.max(F.col("place").bitwiseAND(F.lit((1 << 20) - 1)))).first()[0] or 0) + 1


def landed_records(records: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Records of :func:`positional` by the header of their file, with ``file_name`` and ``record_no``.

    ``file_name`` is the path relative to the qualified ``relative_to`` folder.
    """
    mapped = records.mapInArrow(_map_by_header, RECORD_SCHEMA)
    if relative_to is None:
        name = F.col("file_path")
    else:
        name = F.expr(f"substring(file_path, {len(relative_to) + 2})")
    return mapped.select(name.alias("file_name"), "record_no", *RAW_COLUMNS)


def check_names(spark: SparkSession, path: str) -> None:
    """Raise an error that names the files under ``path`` that Spark would leave out."""
    left_out = skipped_names(spark, path)
    if left_out:
        raise ValueError(f"Spark does not read names that begin with _ or .: {', '.join(left_out[:20])}")


def scan_landed_csv(
    spark: SparkSession, path: str, relative_to: str | None = None, only: list[str] | None = None
) -> DataFrame:
    """Read all files under ``path`` as landed CSV, each by its own header, as raw string records.

    Every file is read, whatever its name ends in, or only those whose full paths are in
    ``only``.  Spark's sources leave out names that begin with ``_`` or ``.``, so such a file is
    an error that names it.  A byte that is not UTF-8 reads as the replacement character.
    One task reads a file, in order.

    One row per record with ``file_name`` (relative to ``relative_to`` when
    given), ``record_no`` from 1 within its file, and the 12 raw columns; a
    column a file lacks is NULL and a header-only file adds no rows.
    """
    check_names(spark, path)
    records = positional(spark.read, path, most_fields(spark, path))
    if only is not None:
        records = records.where(F.col("file_path").isin(only))
    return landed_records(records, qualified(spark, relative_to) if relative_to else None)
