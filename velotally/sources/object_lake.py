"""Read and write the legacy loader's data lake: one Parquet object per count file, with the publisher's headers.

Objects differ in their columns and time units, and some are corrupt. Spark's reader requires a single schema
for all files, so each object is decoded separately with Arrow inside a task.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    format_string,
    lit,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from velotally.functions.file_keys import file_name, object_name
from velotally.operators.ranking import first_per_key
from velotally.programmes import PROGRAMMES
from velotally.session import pickle_module_by_value
from velotally.sources.schemas import (
    COUNT_SCHEMA,
    COUNT_COLUMNS,
    COUNT_HEADERS,
    build_schema,
)
from velotally.storage.files import open_folder
from velotally.storage.scratch import materialize

pickle_module_by_value(__name__)

# Possible statuses of an uploaded object.
CHOSEN = "chosen"
SUPERSEDED = "superseded"
UNREADABLE = "unreadable"
IGNORED = "ignored"
UPLOAD_KEY = ["upload_id", "object_key"]

_PARQUET_SUFFIX = ".parquet"
_BUFFER_BYTES = 32 << 20
# Below this row count, the Parquet footer makes a chunk larger than the raw rows.
_MIN_CHUNK_ROWS = 100
_COUNT_ARROW_SCHEMA = to_arrow_schema(COUNT_SCHEMA)
_OBJECT_ARROW_SCHEMA = pa.schema(
    (
        header,
        (
            pa.time64("us")
            if column == "start_time"
            else _COUNT_ARROW_SCHEMA.field(column).type
        ),
    )
    for header, column in COUNT_HEADERS.items()
)


def classify_objects(objects: DataFrame) -> DataFrame:
    """Return each upload's ``programme``, ``source_file`` and ``status``, without its content.

    Objects outside the programme folders or without a Parquet suffix are ignored. For each programme and source
    file, the readable object with the highest ``upload_id`` is chosen, even across folders.
    """
    key = col("object_key")
    folder_matches = (
        when(key.startswith(f"{p.lake_folder}/"), p.name) for p in PROGRAMMES
    )
    programme = when(key.endswith(_PARQUET_SUFFIX), coalesce(*folder_matches))
    source_file = regexp_replace(file_name(key), r"\.parquet\z", ".csv")
    validated = materialize(
        objects.select(
            "upload_id",
            key,
            programme.alias("programme"),
            when(programme.isNotNull(), source_file).alias("source_file"),
            arrow_udf(_are_readable, "boolean")(
                when(programme.isNotNull(), col("content"))
            ).alias("is_readable"),
        ),
        "tried_objects",
    )
    latest = first_per_key(
        validated.where("is_readable"),
        ["programme", "source_file"],
        [desc("upload_id")],
    )
    fallback_status = (
        when(col("programme").isNull(), IGNORED)
        .when(col("is_readable"), SUPERSEDED)
        .otherwise(UNREADABLE)
    )
    classified = validated.join(
        latest.select(*UPLOAD_KEY, lit(CHOSEN).alias("status")), UPLOAD_KEY, "left"
    )
    return classified.withColumn("status", coalesce("status", fallback_status)).drop(
        "is_readable"
    )


def read_object_counts(objects: DataFrame) -> DataFrame:
    """Decode each readable ``content`` into one row per count, keeping the object's other columns."""

    def decode_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _split_into_single_rows(batches):
            yield from _read_count_batches(
                pa.BufferReader(row["content"][0].as_buffer()),
                row.drop_columns("content"),
            )

    return objects.mapInArrow(
        decode_objects, build_schema(objects.drop("content").schema, COUNT_SCHEMA)
    )


def write_objects(counts: DataFrame, location: str) -> DataFrame:
    """Write one object per programme and source file under ``location``; return each ``object_name`` and ``programme``.

    Each object is a single file, so one task streams its rows. It is written to a unique temporary path and then
    renamed, so readers and retried tasks never see a partial file. Upstream tasks pack the rows into
    compressed chunks before the shuffle.
    """

    def write_object(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        root, name = open_folder(location), key[0].as_py()
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} cannot be the name of an object.")
        folder = name.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        root.create_dir(folder)
        with root.open_output_stream(temp_path) as stream, pq.ParquetWriter(
            stream, _OBJECT_ARROW_SCHEMA
        ) as writer:
            for batch in _coalesce_batches(_unpack_batches(batches)):
                writer.write(batch)
        root.move(temp_path, name)
        yield pa.record_batch({"object_name": [name], "programme": [key[1].as_py()]})

    name = object_name(col("programme"), col("source_file")).alias("object_name")
    object_rows = counts.select(name, "programme", *COUNT_COLUMNS).withColumn(
        "start_time", _to_microseconds("start_time")
    )
    packed = object_rows.mapInArrow(
        _pack_batches, build_schema(object_rows.schema, piece=BinaryType())
    )
    written = packed.groupBy("object_name", "programme").applyInArrow(
        write_object, "object_name string, programme string"
    )
    return materialize(written, "written_objects")


def read_objects(
    object_names: DataFrame, location: str, columns: StructType = COUNT_SCHEMA
) -> DataFrame:
    """Read each ``object_name`` under ``location`` into one row per count, keeping the columns of ``object_names``.

    Only the requested count ``columns`` are decoded. If ``start_time`` is requested as an integer, it is returned
    in its stored unit, which is microseconds for files from ``write_objects``. If ``object_names`` is backed by
    files, the read uses at least as many tasks as wrote those files.
    """
    read_schema = to_arrow_schema(columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = open_folder(location)
        for row in _split_into_single_rows(batches):
            with root.open_input_file(row["object_name"][0].as_py()) as file:
                yield from _read_count_batches(file, row, read_schema)

    n_partitions = max(
        object_names.sparkSession.sparkContext.defaultParallelism,
        len(object_names.inputFiles()),
    )
    return object_names.repartition(n_partitions, "object_name").mapInArrow(
        read_partition, build_schema(object_names.schema, columns)
    )


def format_time_of_day(microseconds: Column) -> Column:
    """Format microseconds since midnight as ``HH:mm:ss``."""
    hours, minutes, seconds = (
        floor(microseconds / (unit * 1_000_000)) for unit in (3600, 60, 1)
    )
    return when(
        microseconds.isNotNull(),
        format_string("%02d:%02d:%02d", hours, minutes % 60, seconds % 60),
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each object's rows into Parquet chunks in ``piece``; small groups pass through with a null ``piece``."""
    for batch in _coalesce_batches(batches):
        indexed = pa.table({"name": batch["object_name"], "row": np.arange(len(batch))})
        group_indices = (
            indexed.group_by("name", use_threads=False)
            .aggregate([("row", "list")])["row_list"]
            .combine_chunks()
        )
        should_pack = pc.greater_equal(
            pc.list_value_length(group_indices), _MIN_CHUNK_ROWS
        )
        unpacked = batch.take(group_indices.filter(pc.invert(should_pack)).flatten())
        yield unpacked.append_column("piece", pa.nulls(len(unpacked), pa.binary()))
        for row_indices in group_indices.filter(should_pack):
            counts = batch.take(row_indices.values)
            chunk = pa.BufferOutputStream()
            with pq.ParquetWriter(
                chunk, _OBJECT_ARROW_SCHEMA, write_statistics=False, store_schema=False
            ) as writer:
                writer.write(_cast_to_object_schema(counts))
            yield counts[:1].append_column(
                "piece", pa.array([chunk.getvalue().to_pybytes()], pa.binary())
            )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reverse ``_pack_batches``, yielding the original rows in the object schema."""
    for batch in batches:
        yield _cast_to_object_schema(batch.filter(batch["piece"].is_null()))
        for chunk in batch["piece"].drop_null():
            yield from pq.ParquetFile(pa.BufferReader(chunk.as_buffer())).iter_batches(
                use_threads=False
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the input into batches of about ``_BUFFER_BYTES``."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BUFFER_BYTES:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, n_bytes = [], 0
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _split_into_single_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    )


def _are_readable(contents: pa.Array) -> pa.Array:
    def is_readable(content: pa.Buffer) -> bool:
        try:
            for batch in pq.ParquetFile(pa.BufferReader(content)).iter_batches(
                use_threads=False
            ):
                batch.validate(full=True)
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
            return False
        return True

    return pa.array(
        [content.is_valid and is_readable(content.as_buffer()) for content in contents],
        pa.bool_(),
    )


def _read_count_batches(
    file: pa.NativeFile,
    metadata_row: pa.RecordBatch,
    read_schema: pa.Schema = _COUNT_ARROW_SCHEMA,
) -> Iterator[pa.RecordBatch]:
    """Yield an object's rows cast to ``read_schema``, each prefixed with the columns of ``metadata_row``."""
    headers = {column: header for header, column in COUNT_HEADERS.items()}

    def read_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
        header = headers[field.name]
        if header not in batch.schema.names or batch[header].null_count == len(batch):
            return pa.nulls(len(batch), field.type)
        values = batch[header].cast(field.type)
        is_time_string = field.name == "start_time" and field.type == pa.string()
        return (
            pc.utf8_slice_codeunits(values, 0, len("HH:mm:ss"))
            if is_time_string
            else values
        )

    projection = (
        None
        if read_schema == _COUNT_ARROW_SCHEMA
        else [headers[name] for name in read_schema.names]
    )
    for batch in pq.ParquetFile(file).iter_batches(
        columns=projection, use_threads=False
    ):
        metadata_columns = [
            pa.repeat(column[0], len(batch)) for column in metadata_row.columns
        ]
        values = [read_column(batch, field) for field in read_schema]
        yield pa.record_batch(
            metadata_columns + values, metadata_row.schema.names + read_schema.names
        )


def _to_microseconds(time_column: str) -> Column:
    hours, minutes, seconds = (
        substring(time_column, position, 2).cast("bigint") for position in (1, 4, 7)
    )
    return ((hours * 60 + minutes) * 60 + seconds) * 1_000_000


def _cast_to_object_schema(counts: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        [
            counts[COUNT_HEADERS[field.name]].cast(field.type)
            for field in _OBJECT_ARROW_SCHEMA
        ],
        schema=_OBJECT_ARROW_SCHEMA,
    )
