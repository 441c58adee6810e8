"""Strategies for joining large, skewed tables to smaller ones."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from feedwright.functions.columns import all_of, column, quote_identifier
from feedwright.operators.cleaning import union_batches
from feedwright.operators.key_filter import BloomFilter
from feedwright.storage.scratch import checkpoint_with_metrics

_HOT_KEY_SAMPLE_FRACTION = 0.01
_MAX_SALTS = 1024
_SALT, _GROUP = "_salt", "_group_key"


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, full, semi or anti equi-join, keeping the left side's key columns and column order.

    With ``null_safe``, null keys match each other.
    """
    right_aliases = {name: f"_right_{i}" for i, name in enumerate(on)}
    key_pairs = [(column(name), F.col(alias)) for name, alias in right_aliases.items()]
    condition = all_of(
        lhs.eqNullSafe(rhs) if null_safe else lhs == rhs for lhs, rhs in key_pairs
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class Lookup:
    """The smaller side of a join, computed once and measured against ``spark.sql.autoBroadcastJoinThreshold``.

    If it is small enough, it is broadcast, and the large side is not shuffled at all. If only its keys are, they pick
    the few rows of the large side that have to be shuffled. In a shuffle, hot keys are split over many tasks.
    """

    def __init__(self, rows: DataFrame):
        size_exprs = (
            f"coalesce(sum({_size_sql(quote_identifier(f.name), f.dataType)}), 0)"
            for f in rows.schema
        )
        self.rows, (self.count, *sizes) = checkpoint_with_metrics(
            rows, [F.count("*"), *map(F.expr, size_exprs)]
        )
        self._column_bytes = dict(zip(rows.columns, sizes))

    def can_broadcast(self, columns: Sequence[str | Column]) -> bool:
        """Return whether ``columns`` fit the broadcast threshold. An expression is assumed to use every column."""
        names = (
            columns
            if all(isinstance(name, str) for name in columns)
            else self.rows.columns
        )
        return sum(
            self._column_bytes[name] for name in names
        ) <= _get_broadcast_threshold(self.rows.sparkSession)

    def attach(
        self,
        large: DataFrame,
        on: Sequence[str],
        how: str = "left",
        *,
        columns: Sequence[str | Column] | None = None,
        null_safe: bool = False,
    ) -> DataFrame:
        """Left or inner join ``large`` to this lookup, optionally selecting only the given lookup ``columns``."""
        required_cols = self.rows.columns if columns is None else [*on, *columns]
        if self.can_broadcast(required_cols) or not self.can_broadcast(on):
            return self._join(large, required_cols, on, how, null_safe)
        matched = self._join(
            self.matching(large, on, null_safe), required_cols, on, "inner", null_safe
        )
        return (
            matched
            if how == "inner"
            else union_batches([matched, self.not_matching(large, on, null_safe)])
        )

    def matching(
        self, large: DataFrame, on: Sequence[str], null_safe: bool = False
    ) -> DataFrame:
        """Return the rows of ``large`` whose key is in this lookup (left semi join)."""
        return self._join(large, on, on, "left_semi", null_safe)

    def matching_in_place(self, large: DataFrame, on: Sequence[str]) -> DataFrame:
        """Like ``matching``, for rows that are too wide to shuffle but whose key columns are cheap to rescan.

        If the keys cannot be broadcast, a Bloom filter is used instead. A key-only join finds its few false positives.
        """
        if self.can_broadcast(on) or not self.hashes_like(large, on):
            return self.matching(large, on)
        key_cols = [column(name) for name in on]
        non_null_df = large.where(all_of(key_col.isNotNull() for key_col in key_cols))
        candidates, _ = BloomFilter(self.rows, F.xxhash64(*key_cols), self.count).split(
            non_null_df
        )
        false_positives = Lookup(self.not_matching(candidates.select(key_cols), on))
        return (
            false_positives.not_matching(candidates, on)
            if false_positives.count
            else candidates
        )

    def not_matching(
        self, large: DataFrame, on: Sequence[str], null_safe: bool = False
    ) -> DataFrame:
        return self._join(large, on, on, "left_anti", null_safe)

    def missing_from(
        self, large: DataFrame, on: Sequence[str], null_safe: bool = False
    ) -> DataFrame:
        """Return the lookup rows whose key is not in ``large``. Only the key columns of ``large`` are read."""
        keys = large.select(*map(column, on))
        existing = (
            F.broadcast(self.matching(keys, on, null_safe).distinct())
            if self.can_broadcast(on)
            else keys.distinct()
        )
        return join_on(self.rows, existing, on, "left_anti", null_safe)

    def hashes_like(self, large: DataFrame, on: Sequence[str]) -> bool:
        """Return whether equal keys hash identically on both sides: their types match and have no collation."""
        small_types, large_types = (
            [t for _, t in df.select(*map(column, on)).dtypes]
            for df in (self.rows, large)
        )
        return small_types == large_types and not any(
            " collate " in dtype for dtype in small_types
        )

    def full_join(
        self, large: DataFrame, rows: DataFrame, agg_expr: Column, name: str
    ) -> DataFrame:
        """Full outer join ``large`` with ``rows`` aggregated by key. This lookup must hold their distinct keys.

        Adds the struct column ``name`` with each group's key and the fields of ``agg_expr``. The key must satisfy
        ``hashes_like`` for ``large``, and composite keys are compared null-safely. The aggregation and the join share
        one shuffle of ``rows``. Only the rows of ``large`` that pass a Bloom filter of the keys are shuffled; hot keys
        use a broadcast join instead.
        """
        on = self.rows.columns
        key_hash = F.xxhash64(*map(column, on))
        bloom_filter = BloomFilter(self.rows, key_hash, self.count)
        hot_hashes = _hot_hashes(
            bloom_filter.split(large)[0],
            key_hash,
            at_most=_get_num_salts(large.sparkSession),
        )
        is_hot = key_hash.isin(hot_hashes)
        packed_key, unpacked_cols = _pack_join_key(on)
        to_shuffle, unshuffled = bloom_filter.split(
            large.withColumn(_GROUP, packed_key), unless=is_hot
        )

        def aggregate_by_key(condition: Column) -> DataFrame:
            aggregated = (
                rows.where(condition)
                .groupBy(packed_key.alias(_GROUP))
                .agg(agg_expr.alias(name))
            )
            return aggregated.withColumn(name, F.struct(*unpacked_cols, f"{name}.*"))

        shuffled = join_on(
            to_shuffle, aggregate_by_key(~is_hot).hint("merge"), [_GROUP], "full"
        )
        if not hot_hashes:
            return union_batches([shuffled, unshuffled]).drop(_GROUP)
        hot_df = aggregate_by_key(is_hot)
        existing_keys = large.where(is_hot).select(packed_key.alias(_GROUP)).distinct()
        # A key whose hash collides with that of a hot key may still be missing from the large side.
        unmatched = join_on(
            hot_df, F.broadcast(existing_keys), [_GROUP], "left_anti"
        ).select(name)
        return union_batches(
            [
                shuffled,
                join_on(unshuffled, F.broadcast(hot_df), [_GROUP], "left"),
                unmatched,
            ]
        ).drop(_GROUP)

    def _join(
        self,
        large: DataFrame,
        columns: Sequence[str | Column],
        on: Sequence[str],
        how: str,
        null_safe: bool,
    ) -> DataFrame:
        small = self.rows.select(*map(column, columns))
        if self.can_broadcast(columns):
            return join_on(large, F.broadcast(small), on, how, null_safe)
        return _salted_join(large, small, on, how, null_safe)


def _pack_join_key(key: Sequence[str]) -> tuple[Column, list[Column]]:
    """Return the join key packed into one column, and the expressions that unpack it from ``_GROUP``.

    Struct equality is null-safe. An explicit null-safe join would partition on different expressions than the
    aggregation does, causing a second shuffle.
    """
    if len(key) == 1:
        return column(key[0]), [F.col(_GROUP).alias(key[0])]
    return F.struct(*(column(name).alias(name) for name in key)), [
        F.col(_GROUP)[name].alias(name) for name in key
    ]


def _salted_join(
    large: DataFrame, small: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Salt hot keys to spread their rows across tasks, replicating the matching ``small`` rows for each salt."""
    num_salts = _get_num_salts(large.sparkSession)
    key_hash = F.xxhash64(*map(column, on))
    hot_hashes = _hot_hashes(large, key_hash, at_most=num_salts)
    # Force a sort-merge join: Spark estimates any string at 20 bytes and could broadcast a table measured as too large.
    small = small.hint("merge")
    if not hot_hashes:
        return join_on(large, small, on, how, null_safe)
    # Equal keys hash identically only if they have the same type on both sides.
    small = small.withColumns(
        {name: column(name).cast(large.schema[name].dataType) for name in on}
    )
    is_hot = key_hash.isin(hot_hashes)
    # Unlike a random salt, the partition ID is stable across task retries. Unlike a hash, it spreads duplicate rows.
    salt = F.pmod(F.spark_partition_id(), F.lit(num_salts))
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = large.withColumn(_SALT, F.when(is_hot, salt).otherwise(0))
    return join_on(
        salted, small.withColumn(_SALT, all_salts), [*on, _SALT], how, null_safe
    ).drop(_SALT)


def _get_num_salts(spark: SparkSession) -> int:
    """Return the salt count. With too few salts per shuffle partition, some would get several and others none."""
    return min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS)


def _hot_hashes(rows: DataFrame, key_hash: Column, at_most: int) -> list[int]:
    """Return the hashes of keys that account for over 1 / ``at_most`` of the rows, estimated from a sample."""
    counts = (
        rows.select(key_hash.alias("hash"))
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup("hash")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).limit(at_most + 1).collect())
    sample_size = top_counts.pop(None, 0)
    return [
        hash_value
        for hash_value, count in top_counts.items()
        if count > max(sample_size / at_most, 1)
    ]


def _size_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{value}.{quote_identifier(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _size_sql(f"CAST({value} AS STRING)", StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    return "8L"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
