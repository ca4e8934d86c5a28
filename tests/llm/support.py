"""Test helpers: small synthetic corpora and pure-Python reference tokenizers."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "rank",
        "key",
        "count",
        "counts",
        "size",
        "line",
        "lines",
        "blocks",
        "words",
        "shared",
        "region",
    ),
    *(
        "stratum",
        "kept",
        "target",
        "token",
        "rule",
        "verdict",
        "host",
        "layout",
        "paths",
        "toxic",
        "n_rows",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "x",
    "\t\v\f\r",
    "naïve\u00a0Straße İK 😀 \x00 end",
    "a" * 300,
    "ab " * 200,
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that test for name collisions and must not affect results."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with zero-based IDs, randomized row order and clashing columns."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return with_clashing_columns(table(spark, rows, "doc_id bigint, text string"))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ID, which must be the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate space-separated random words that rarely repeat."""
    alphabet = ascii_lowercase + "é"
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def lowered(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan uses only built-in operators and has no Cartesian or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
