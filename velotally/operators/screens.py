"""Probabilistic pre-filters that avoid shuffling irrelevant rows.

These filters can produce false positives but never false negatives, so they must be followed by an exact check.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    substring,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from velotally.functions.periods import (
    FIRST_HOUR,
    SLOT_MINUTES,
    SLOTS_PER_HOUR,
    is_quarter_hour,
)
from velotally.storage.scratch import materialize

# Maximum filter size in 64-bit words. Gives a false positive rate below 2% at ten million fingerprints.
MAX_WORDS = 1 << 21

_N_HASH_PROBES = 3
# Fingerprints that differ only in this many low-order bits belong to the same bucket and share a word.
_BUCKET_BITS = 5
_BUCKET_OFFSET_MASK = (1 << _BUCKET_BITS) - 1


def split_by_bloom_filter(
    df: DataFrame, fingerprint: Column, target_fingerprints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches by their 64-bit ``fingerprint``.

    A Bloom filter of the single-column ``target_fingerprints`` is broadcast as a bounded-size table, so ``df``
    is not shuffled. Half of each word encodes buckets and half encodes offsets within them, so a full bucket
    does not saturate the word.
    """
    value = col("_fingerprint")
    bucket = shiftright(value, _BUCKET_BITS)
    word_index = bucket.bitwiseAND(MAX_WORDS - 1)
    probes = (
        _bit_mask(32 + shiftright(F.hash(bucket), 5 * probe).bitwiseAND(31))
        for probe in range(_N_HASH_PROBES)
    )
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        probes,
        _bit_mask(value.bitwiseAND(_BUCKET_OFFSET_MASK)),
    )
    words = (
        target_fingerprints.toDF("_fingerprint")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    bloom_filter = broadcast(materialize(words, "screen"))
    joined = df.withColumn("_fingerprint", fingerprint).join(
        bloom_filter, word_index == col("_word"), "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.where(might_match).select(df.columns), joined.where(
        ~might_match
    ).select(df.columns)


def split_duplicate_candidates(
    counts: DataFrame, series_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split counts into possible duplicates and definitely unique rows by ``series_keys`` and ``start_time``.

    Each count maps to one bit in a bucket of 32 quarter hours, so only a few aggregates per bucket are shuffled.
    """
    fingerprint = _time_fingerprint(series_keys)
    value = col("fingerprint")
    seen_bits = col("seen")
    mask = _bit_mask(value.bitwiseAND(_BUCKET_OFFSET_MASK))
    buckets = (
        counts.select(fingerprint.alias("fingerprint"))
        .groupBy(shiftright(value, _BUCKET_BITS).alias("run"))
        .agg(
            count("*").alias("n_rows"),
            bit_or(mask).alias("seen"),
            try_sum(mask).alias("total"),
        )
    )
    n_duplicates = col("n_rows") - bit_count(seen_bits)
    duplicate_sum = col("total") - seen_bits
    # The sum has one set bit per duplicate row unless two share a bit. In that case, every seen offset is a candidate.
    candidate_bits = when(
        bit_count(duplicate_sum) == n_duplicates, duplicate_sum
    ).otherwise(seen_bits)
    candidate_fingerprints = (
        buckets.where(n_duplicates > 0)
        .withColumn("place", explode(sequence(lit(0), lit(_BUCKET_OFFSET_MASK))))
        .where(getbit(candidate_bits, "place") == 1)
        .select(shiftleft("run", _BUCKET_BITS) + col("place"))
    )
    return split_by_bloom_filter(counts, fingerprint, candidate_fingerprints)


def build_anti_join_sql(
    source: str, excluded: str, known: str, keys: Sequence[str]
) -> str:
    """Build SQL for a view that anti-joins ``source`` to ``excluded``. ``known`` must contain every source key.

    All three are SQL queries. Each key hashes to one bit in a bounded-size bitmap. Rows are filtered map-side,
    and reach the exact join only when a retained key and an excluded key collide on their bit.
    """
    key_list = ", ".join(keys)
    word_index = f"shiftright(xxhash64({key_list}), 6) & {MAX_WORDS - 1}"
    mask = f"shiftleft(1L, int(xxhash64({key_list}) & 63))"
    # Use an outer join for the exact check, because Spark would push an anti join below the pre-filter.
    return f"""
        WITH unwanted AS (SELECT {key_list}, true AS _is_unwanted FROM ({excluded})),
        screen AS (
            SELECT
                {word_index} AS _word,
                bit_or(if(_is_unwanted, {mask}, 0)) AS _unwanted,
                bit_or(if(_is_unwanted, 0, {mask})) AS _wanted
            FROM ({known}) LEFT JOIN unwanted USING ({key_list})
            GROUP BY {word_index}
            HAVING _unwanted != 0
        ),
        doubtful AS (
            SELECT /*+ BROADCAST(screen) */ given.*
            FROM ({source}) AS given JOIN screen ON {word_index} = _word
            WHERE _unwanted & _wanted != 0 AND _unwanted & _wanted & {mask} != 0
        )
        SELECT /*+ BROADCAST(screen) */ given.*
        FROM ({source}) AS given LEFT JOIN screen ON {word_index} = _word
        WHERE zeroifnull(_unwanted) & {mask} = 0
        UNION ALL
        SELECT /*+ MERGE(unwanted) */ doubtful.*
        FROM doubtful LEFT JOIN unwanted ON {" AND ".join(f"doubtful.{name} = unwanted.{name}" for name in keys)}
        WHERE _is_unwanted IS NULL
    """


def _time_fingerprint(series_keys: Sequence[str]) -> Column:
    """Fingerprint the series keys and start time, even if malformed. Consecutive quarter hours get consecutive values."""
    start_time = col("start_time")
    hours, minutes = (
        substring(start_time, position, 2).try_cast("int") for position in (1, 4)
    )
    slot_index = zeroifnull(
        (hours - FIRST_HOUR) * SLOTS_PER_HOUR + (minutes / SLOT_MINUTES).cast("int")
    )
    series_hash = xxhash64(*series_keys, when(~is_quarter_hour(start_time), start_time))
    return shiftleft(series_hash, _BUCKET_BITS).bitwiseXOR(slot_index.cast("bigint"))


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
