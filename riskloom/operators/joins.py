"""Equi-joins against tables that have one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import get_shuffle_partitions

# Lookup rows take about 100 bytes at most, so this caps a broadcast at roughly 50 MB.
MAX_BROADCAST_ROWS = 500_000

# Fraction of rows at which a key counts as hot. At most 1 / HOT_KEY_FRACTION keys are collected.
HOT_KEY_FRACTION = 0.001


def left_join_profile(rows: DataFrame, profile: DataFrame, key: str) -> DataFrame:
    """Left join a profile on ``key``, leaving its columns null for unmatched rows.

    A sort-merge join is preferred over a broadcast join for two reasons. Spark underestimates
    the profile's size, as it grows with the data and is much wider than its source table. The
    profile is also already partitioned by the join key.
    """
    right = profile.withColumnRenamed(key, "_profile_key").hint("merge")
    return rows.join(right, F.expr(f"{key} = _profile_key"), "left").drop(
        "_profile_key"
    )


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, key: str, words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Apply a Bloom filter of the keys in ``lookup`` to ``rows``, without shuffling ``rows``.

    Each lookup key sets one bit in a broadcast bitmap of at most ``words`` 64-bit words. False
    positives are possible, so an exact join must follow. A key's rows are kept or dropped together.
    """
    if rows.schema[key].dataType != lookup.schema[key].dataType:
        # Equal keys of different types have different hashes.
        return rows
    word_index = f"pmod(xxhash64({key}) >> 6, {words})"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = lookup.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    spread_by: str,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    *,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a narrow lookup table with one row per key.

    A lookup of at most ``broadcast_rows`` rows is broadcast. Otherwise hot keys are salted across
    all shuffle partitions using the ``spread_by`` column, and only their lookup rows are
    replicated. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``lookup_rows``
    to skip counting the lookup. Semi joins are prefiltered, so few unmatched rows are shuffled.
    """
    if (lookup.count() if lookup_rows is None else lookup_rows) <= broadcast_rows:
        return rows.join(F.broadcast(lookup), key, how)
    if how == "left_semi":
        rows = bloom_prefilter(rows, lookup, key)
    if spread_by == key:
        # Salting by the join key cannot reduce skew, adds a pass and loses the key partitioning.
        return rows.join(lookup, key, how)
    is_hot = F.col(key).isin(
        rows.select(key).dropna().freqItems([key], HOT_KEY_FRACTION).first()[0]
    )
    num_salts = get_shuffle_partitions(rows.sparkSession)
    row_salt = F.when(is_hot, F.pmod(F.hash(spread_by), num_salts)).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = rows.withColumn("_salt", row_salt)
    return salted.join(
        lookup.withColumn("_salt", lookup_salts), [key, "_salt"], how
    ).drop("_salt")
