"""Join helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from trialveil.errors import SchemaError
from trialveil.functions.text import named
from trialveil.session import is_small, get_shuffle_partitions

# Maximum number of keys to broadcast explicitly. Keys are always counted first.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum number of keys to salt. Any key beyond this limit holds under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Maximum number of 64-bit words in a Bloom filter, and the bits each key sets within one word.
FILTER_WORDS = 1 << 19
FILTER_BITS_PER_KEY = 4

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 1
MIN_SAMPLED_ROWS = 50


def hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys that would each fill over half of an average shuffle partition.

    The estimate comes from a sample of the key columns. It only affects partitioning, so it cannot
    change a join's result. A small table has no hot keys.
    """
    keys_df = df.select(*map(named, keys))
    if is_small(keys_df):
        return []
    sampled = keys_df.sample(SAMPLE_FRACTION, SAMPLE_SEED).select(
        _hash_keys(keys).alias("key")
    )
    top_counts = dict(
        sampled.rollup("key").count().orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    )
    n_sampled = top_counts.pop(None, 0)
    threshold = max(
        MIN_SAMPLED_ROWS, n_sampled / get_shuffle_partitions(df.sparkSession) / 2
    )
    return [key for key, count in top_counts.items() if count >= threshold]


def has_hot_key(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Check whether a row's key hash is among those from :func:`hot_keys`. Never null."""
    return _hash_keys(keys).isin(list(hot))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size that has at most one row per key.

    Spark broadcasts a small lookup. Otherwise, hot keys are salted: their rows are spread across
    all partitions, and only their lookup rows are replicated. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``. Detecting hot keys takes an extra scan of the keys of ``df``, so
    checkpoint it if it is expensive to compute, or pass ``hot`` if they are known.
    """
    _require_same_types(df, lookup, keys)
    join = null_safe_join if null_safe else _plain_join
    if hot is None and not is_small(lookup):
        hot = hot_keys(df, keys)
    if not hot:
        return join(df, lookup, keys, how)

    is_hot = has_hot_key(keys, hot)
    n_salts = when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    # Salting by partition id spreads even exact duplicates and is stable across task retries.
    salted = df.withColumn("_salt", spark_partition_id() % n_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [
        named(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to a superset of the rows whose key is in ``lookup``, to reduce a later shuffle.

    If ``lookup`` is small, its key hashes are broadcast. Otherwise, ``df`` is returned unfiltered.
    """
    _require_same_types(df, lookup, keys)
    hashes = lookup.select(_hash_keys(keys).alias("_wanted"))
    if hashes.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(broadcast(hashes), _hash_keys(keys) == col("_wanted"), "left_semi")


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    unwanted: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key definitely is not.

    ``df`` is not shuffled: ``lookup``, however large, is broadcast as a Bloom filter of bounded
    size. The false positive rate grows with the number of keys. Rows matching the ``unwanted``
    predicate, which must never evaluate to null, always go to the second DataFrame.
    """
    _require_same_types(df, lookup, keys)
    key_hash = _hash_keys(keys)
    word_index = pmod(shiftrightunsigned(key_hash, 32), lit(FILTER_WORDS))
    bitmask, one = lit(0), lit(1).cast("long")
    for index in range(FILTER_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, bit_position))
    bloom = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = df.join(broadcast(bloom), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    if unwanted is not None:
        may_match &= ~unwanted
    return probed.filter(may_match).drop(*bloom.columns), probed.filter(
        ~may_match
    ).drop(*bloom.columns)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized column of numeric keys and add a broadcast hint if it is small."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if join key types differ, since equal values of different types hash differently."""
    left_schema, right_schema = (
        df.select(*map(named, keys)).schema for df in (left, right)
    )
    if any(lhs.dataType != rhs.dataType for lhs, rhs in zip(left_schema, right_schema)):
        raise SchemaError(
            f"join keys {list(keys)} must have the same types on both sides"
        )


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*map(named, keys))


def _plain_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    joined = left.join(right, list(keys), how)
    right_cols = joined.columns[len(left.columns) :]
    return joined.select(*map(named, left.columns + right_cols))
