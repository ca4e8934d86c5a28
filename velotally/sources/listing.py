"""Parse the publisher's bucket listing: saved XML pages that list every published file."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, explode_outer, lit

from velotally.functions.file_keys import file_name, object_name, programme_of
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_BASE_URL = "https://counts.example/"


def read_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its ``file_keys``, which is null if the page cannot be parsed.

    A page cannot be parsed if it is truncated, otherwise malformed, or not a bucket listing. A UDF is
    needed because Spark's ``xpath`` fails the job on such a page and ``from_xml`` returns partial results.
    """
    parse_keys_udf = arrow_udf(_parse_page_keys_batch, "array<string>")
    return pages.select(
        "page_id", "fetched_at", parse_keys_udf("xml_text").alias("file_keys")
    )


def unreadable_pages(listing: DataFrame) -> DataFrame:
    """Return the pages that ``read_pages`` could not parse, which should be fetched again."""
    return listing.where(col("file_keys").isNull()).select("page_id", "fetched_at")


def extract_count_files(
    listing: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return each distinct programme file key from ``read_pages``, with its URL, file name and object name."""
    key = col("file_key")
    keys = listing.select(explode_outer("file_keys").alias("file_key"))
    return (
        keys.where(programme_of(key).isNotNull())
        .distinct()
        .select(
            key,
            programme_of(key).alias("programme"),
            concat(lit(base_url), key).alias("url"),
            file_name(key).alias("file_name"),
        )
        .withColumn("object_name", object_name(col("programme"), col("file_name")))
    )


def _parse_page_keys_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_page_keys(xml_text) for xml_text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _parse_page_keys(xml_text: str) -> list[str] | None:
    try:
        root = ElementTree.fromstring(xml_text)
    except ElementTree.ParseError:
        return None
    if root.tag.rpartition("}")[2] != "ListBucketResult":
        return None
    return ["".join(key.itertext()) for key in root.iterfind("{*}Contents/{*}Key")]
