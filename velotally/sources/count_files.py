"""Select the latest delivery of each count file and parse it into typed rows."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    desc,
    get,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from velotally.functions.arrays import with_pushdown_barrier
from velotally.functions.coercion import coerce_date, coerce_time, coerce_whole_number
from velotally.functions.csv_text import get_header_indexes, select_fields, split_fields
from velotally.functions.file_keys import file_name, is_csv, programme_of
from velotally.operators.ranking import first_per_key
from velotally.operators.repair import REJECTED, first_record, repair_records
from velotally.sources.file_parts import BEFORE_WHOLE_LINE, read_parts
from velotally.sources.lines import file_lines
from velotally.sources.schemas import COUNT_COLUMNS, COUNT_HEADERS
from velotally.storage.scratch import materialize

# Values of the ``role`` column, in addition to REJECTED.
HEADER = "header"
EMPTY = "empty"
COUNT_ROW = "count"


def with_source_file(deliveries: DataFrame) -> DataFrame:
    """Add ``source_file``, the base name that identifies a file in the lake."""
    return deliveries.withColumn("source_file", file_name(col("file_key")))


def get_latest_deliveries(
    deliveries: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Return the latest CSV delivery for each ``programme`` and ``source_file``, without its body.

    If ``listing`` is given, only deliveries whose ``file_key`` appears in it are considered. Deliveries are
    ranked across directories by latest ``published_at``, with ties broken by highest ``delivery_id``.
    """
    key = col("file_key")
    candidates = (
        deliveries
        if listing is None
        else deliveries.join(listing.select(key), "file_key", "semi")
    )
    versions = (
        with_source_file(candidates.where(is_csv(key)))
        .select(
            programme_of(key).alias("programme"),
            "source_file",
            "published_at",
            "delivery_id",
        )
        .where(col("programme").isNotNull())
    )
    return first_per_key(
        versions,
        ["programme", "source_file"],
        [desc("published_at"), desc("delivery_id")],
    )


@dataclass(frozen=True)
class Deliveries:
    """Delivered count files, one per row of ``table``. For plain files, ``folder`` is their root directory."""

    table: DataFrame
    folder: str | None = None

    def parts(self, boundary: re.Pattern[bytes] = BEFORE_WHOLE_LINE) -> DataFrame:
        """Return ``delivery_id``, ``file_key``, ``part_no`` and ``body`` per file part. Only plain files are split."""
        if not self.folder:
            return self.table.select(
                "delivery_id", "file_key", lit(0).alias("part_no"), "body"
            )
        return read_parts(
            materialize(self.table.select("delivery_id", "file_key", "size"), "files"),
            self.folder,
            boundary,
        )

    def blocks(self, boundary: re.Pattern[bytes] = BEFORE_WHOLE_LINE) -> DataFrame:
        """Return the lines of each ``delivery_id`` as one block per file part."""
        if not self.folder:
            return file_lines(self.table.select("delivery_id", "body"))
        return _attach_file_headers(self.parts(boundary)).select(
            "delivery_id", "first_line_no", "lines"
        )

    def all_records(self) -> DataFrame:
        """Parse the records of every ``delivery_id``, as in ``parse_count_records``."""
        return _parse_records_with_headers(
            _attach_file_headers(self.parts())
            if self.folder
            else _with_header(self.blocks())
        )

    def records(self, versions: DataFrame) -> DataFrame:
        """Parse only the deliveries in the stored ``versions`` table, keeping its columns except ``published_at``."""
        selected = versions.drop("published_at")
        if self.folder:
            files = self.table.select("delivery_id", "file_key", "size").join(
                selected, "delivery_id"
            )
            return _parse_records_with_headers(
                _attach_file_headers(
                    read_parts(materialize(files, "chosen_files"), self.folder)
                )
            )
        min_published_micros = versions.select(
            unix_micros(F.min("published_at"))
        ).first()[0]
        # This predicate is pushed down to the scan, which skips the bodies of all older deliveries.
        recent = self.table.where(
            col("published_at") >= timestamp_micros(lit(min_published_micros))
        )
        return parse_count_records(
            recent.select("delivery_id", "body").join(selected, "delivery_id")
        )


def parse_count_records(files: DataFrame) -> DataFrame:
    """Parse each ``body`` into repaired records with a ``role`` and the eleven count columns as strings.

    Fields are mapped by name using each file's header. The header layout is stored on the file's
    blocks to avoid a join. Count columns are only populated for records with the role ``count``.
    """
    return _parse_records_with_headers(_with_header(file_lines(files)))


def with_typed_values(
    records: DataFrame, day_first: Column | bool = False
) -> DataFrame:
    """Cast the date, time and count columns from ``parse_count_records``. Unparseable values become null."""
    return records.withColumns(
        {
            "survey_date": coerce_date(col("survey_date"), day_first),
            "start_time": coerce_time(col("start_time")),
            "count_value": coerce_whole_number(col("count_value")),
        }
    )


def select_count_rows(records: DataFrame, day_first: bool = False) -> DataFrame:
    """Return typed count rows from ``parse_count_records`` output, including duplicates."""
    counts = records.where(col("role") == COUNT_ROW).drop(
        "record", "status", "n_lines", "role"
    )
    return with_typed_values(counts, day_first)


def select_loadable_records(
    records: DataFrame, day_first: Column | bool = False
) -> DataFrame:
    """Return the parsed records to load into the lake: typed counts, and rejected records with their text."""
    role = col("role")
    loadable = records.where(role.isin(COUNT_ROW, REJECTED)).withColumn(
        "record", when(role == REJECTED, col("record"))
    )
    return with_typed_values(loadable, day_first)


def _with_header(blocks: DataFrame) -> DataFrame:
    """Parse each block's first record as a header, adding its block-relative line number and column layout."""
    header = col("header")
    return (
        blocks.withColumn("header", first_record(col("lines")))
        .withColumn("header_line_no", header["start"] + 1)
        .withColumn(
            "layout", get_header_indexes(split_fields(header["record"]), COUNT_HEADERS)
        )
        .drop("header")
    )


def _attach_file_headers(parts: DataFrame) -> DataFrame:
    """Convert parts to blocks with file-level line numbers and headers. The windows process metadata only."""
    blocks = materialize(
        _with_header(file_lines(parts)).withColumn("size", size("lines")), "file_parts"
    )
    file_window = Window.partitionBy("delivery_id")
    block_header = struct(
        (col("first_line_no") + col("header_line_no") - 1).alias("header_line_no"),
        "layout",
    )
    block_metadata = (
        blocks.withColumn(
            "first_line_no",
            F.sum("size").over(file_window.orderBy("part_no")) - col("size") + 1,
        )
        .withColumn(
            "header",
            F.min(when(col("header_line_no").isNotNull(), block_header)).over(
                file_window
            ),
        )
        .select("delivery_id", "part_no", "first_line_no", "header.*")
    )
    block_contents = blocks.drop(
        "first_line_no", "header_line_no", "layout", "size", "file_key"
    )
    return block_contents.join(block_metadata, ["delivery_id", "part_no"]).drop(
        "part_no"
    )


def _parse_records_with_headers(blocks: DataFrame) -> DataFrame:
    is_rejected = col("status") == REJECTED
    is_header = col("line_no") == col("header_line_no")
    fields = when(
        ~is_rejected & ~is_header,
        select_fields(split_fields(col("record")), col("layout")),
    )
    raw_values = {
        column: get("fields", index)
        for index, column in enumerate(COUNT_HEADERS.values())
    }
    role = (
        when(is_rejected, REJECTED)
        .when(is_header, HEADER)
        .when(array_max("fields").isNull(), EMPTY)
        .otherwise(COUNT_ROW)
    )
    return (
        repair_records(blocks)
        .withColumn("fields", with_pushdown_barrier(fields))
        .withColumns(
            {"role": role} | {column: raw_values[column] for column in COUNT_COLUMNS}
        )
        .drop("header_line_no", "layout", "fields")
    )
