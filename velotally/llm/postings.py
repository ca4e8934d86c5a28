"""Finds the few duplicate keys in a very large collection of hashed keys.

Every deduplication operator starts by emitting postings for each document, and most of their keys are unique.
Postings are therefore shuffled as arrays, one row per batch and shard, and only shared ones are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from velotally.llm.ragged import Ragged, has_equal_neighbour, is_repeated, run_offsets
from velotally.llm.text import iter_chunks, combine_hashes
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

POSTINGS_PER_SHARD = 500_000

PostingsBuilder = Callable[[pa.RecordBatch], pa.RecordBatch]


def find_shared_postings(
    df: DataFrame,
    build_postings: PostingsBuilder,
    schema: str,
    n_expected: int,
    text_column: str = "text",
) -> DataFrame:
    """Return the postings whose ``key`` occurs more than once.

    ``build_postings`` converts a chunk of ``df`` to postings with ``schema``, which must include the 64-bit integers
    ``key`` and ``doc_id``. ``n_expected`` estimates the posting count; it sizes the shards without affecting the result.

    Hot keys are salted to avoid skew. Postings with the same key within a batch are already known to be shared, so only
    the first goes to the key's shard and the rest are salted by document. The columns other than ``text_column`` must
    identify a row; partitions are sorted by them so that a retried task routes every posting to the same shard.
    """
    output_schema = StructType.fromDDL(schema)
    array_fields_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in output_schema
    )
    n_shards = n_expected // POSTINGS_PER_SHARD + int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for postings in map(build_postings, iter_chunks(batches, text_column)):
            buffer.append(postings)
            n_buffered += len(postings)
            if n_buffered >= POSTINGS_PER_SHARD:
                yield _group_by_shard(pa.concat_batches(buffer), n_shards)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _group_by_shard(pa.concat_batches(buffer), n_shards)

    sorted_df = df.sortWithinPartitions(df.drop(text_column).columns)
    shards = sorted_df.mapInArrow(
        shard_postings, f"shard bigint, known array<boolean>, {array_fields_ddl}"
    )
    return shards.groupBy("shard").applyInArrow(_filter_shared_in_shard, output_schema)


def _group_by_shard(postings: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    keys = postings["key"].to_numpy()
    order = np.argsort(keys)
    is_shared_in_batch = np.zeros(len(keys), bool)
    salts = postings["doc_id"].to_numpy().copy()
    is_shared_in_batch[order] = has_equal_neighbour(keys[order])
    salts[np.minimum.reduceat(order, run_offsets(keys[order])[:-1])] = 0
    shard_ids = (combine_hashes(keys, salts) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    columns = {"known": is_shared_in_batch[order]} | dict(
        zip(postings.schema.names, postings.take(order).columns)
    )
    list_columns = {
        name: Ragged(values, offsets).to_arrow() for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[offsets[:-1]]].astype(np.int64)} | list_columns
    )


def _filter_shared_in_shard(shard: pa.Table) -> pa.Table:
    postings = pa.table(
        {
            name: shard[name].combine_chunks().flatten()
            for name in shard.schema.names[1:]
        }
    )
    is_shared = postings["known"].to_numpy() | is_repeated(postings["key"].to_numpy())
    return postings.drop_columns("known").filter(is_shared)
