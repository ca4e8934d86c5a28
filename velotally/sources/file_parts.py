"""Read plain count files of any size in parallel by byte range.

Files are split at record boundaries, by default just before a complete line, which ends any multiline record repair.
Each task finds both boundaries of its own part, so the parts are contiguous without a preliminary scan.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_valid_utf8,
    sequence,
    zeroifnull,
)

from velotally.operators.repair import RECORD_WIDTH
from velotally.session import pickle_module_by_value
from velotally.storage.files import BYTES_PER_TASK, open_folder

pickle_module_by_value(__name__)

PART_BYTES = 32 << 20

_FIELD = rb'(?:[^",\r\n]|"[^"\r\n]*+")*+'
# Split at the end of a match. A part must not start with a byte-order mark, which would be mistaken for the file's BOM.
BEFORE_WHOLE_LINE = re.compile(
    rb"[\r\n](?!\xef\xbb\xbf)(?=(?:%b,){%d}%b[\r\n])"
    % (_FIELD, RECORD_WIDTH - 1, _FIELD)
)
# The legacy loader ignored quotes and ended a record after each line with the expected number of commas.
AFTER_COMPLETE_LINE = re.compile(
    rb"[\r\n](?:[^,\r\n]*+,){%d}[^,\r\n]*+[\r\n]++(?=[^\xef])" % (RECORD_WIDTH - 1)
)
_INITIAL_READ_BYTES = 1 << 14


def read_parts(
    files: DataFrame, location: str, boundary: re.Pattern[bytes] = BEFORE_WHOLE_LINE
) -> DataFrame:
    """Read each ``file_key`` under ``location`` as one row per part, replacing ``size`` with ``part_no`` and ``body``.

    ``files`` must be materialized. Every file has at least one part, and parts may be empty.
    """
    part_bytes = PART_BYTES

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = open_folder(location)
        for part in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            part_no = part["part_no"][0].as_py()
            with root.open_input_file(part["file_key"][0].as_py()) as file:
                start, end = (
                    _find_next_split(file, index * part_bytes, boundary)
                    for index in (part_no, part_no + 1)
                )
                yield part.append_column(
                    "body", pa.array([file.read_at(end - start, start)], pa.binary())
                )

    n_bytes = files.select(zeroifnull(F.sum("size"))).first()[0]
    n_tasks = (
        n_bytes // BYTES_PER_TASK + files.sparkSession.sparkContext.defaultParallelism
    )
    part_nos = sequence(lit(0), floor(col("size") / part_bytes))
    parts = (
        files.withColumn("part_no", explode(part_nos))
        .drop("size")
        .repartition(n_tasks, "file_key", "part_no")
    )
    schema = parts.withColumn("body", lit(None).cast("binary")).schema
    return parts.mapInArrow(read_batches, schema).withColumn(
        "body", make_valid_utf8(col("body").cast("string"))
    )


def _find_next_split(
    file: pa.NativeFile, offset: int, boundary: re.Pattern[bytes]
) -> int:
    """Return the first split point found scanning from ``offset``, or EOF if none. Offset 0 is a split point."""
    if not 0 < offset < file.size():
        return min(offset, file.size())
    read_size = _INITIAL_READ_BYTES
    while (
        not (match := boundary.search(file.read_at(read_size, offset - 1)))
        and offset + read_size <= file.size()
    ):
        read_size *= 4
    return offset - 1 + match.end() if match else file.size()
