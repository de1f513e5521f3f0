"""Joins and aggregations that stay balanced under heavy key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from gaugeline.functions.columns import alias_columns, all_of
from gaugeline.session import SHUFFLE_PARTITIONS_SETTING, materialise

BROADCAST_BYTES_SETTING = "spark.gaugeline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
_BUCKETS_PER_TASK = 16
_SMALL_ROW_COUNT = 100


class HotKeySalting(NamedTuple):
    """Salt counts that spread the rows of hot keys across tasks by hashing the ``identity`` column.

    Keys are counted in a fixed number of hash buckets per shuffle partition, which bounds the
    data collected to the driver and broadcast, regardless of key cardinality.
    """

    bucket: Column
    salts: DataFrame
    identity: str

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        id_col: str,
        weight_col: str | None = None,
    ) -> HotKeySalting | None:
        """Detect hot keys by row count or summed ``weight_col``; return None if there are none."""
        spark = rows.sparkSession
        num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_TASK * num_partitions))
        counts = (
            rows.groupBy(bucket)
            .agg(F.sum(weight_col or lit(1)))
            .toPandas()
            .to_numpy()
            .tolist()
        )
        target_size = max(
            sum(count for _, count in counts) / num_partitions, _SMALL_ROW_COUNT
        )
        hot_buckets = [
            (index, math.ceil(4 * count / target_size))
            for index, count in counts
            if count > target_size
        ]
        if not hot_buckets:
            return None
        return cls(
            bucket,
            spark.createDataFrame(hot_buckets, "_bucket bigint, _salts int"),
            id_col,
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's ``_salt`` values."""
        return self._salted(
            rows, lambda num_salts: pmod(F.hash(self.identity), num_salts)
        )

    def copied(self, summaries: DataFrame) -> DataFrame:
        """Replicate each summary row for every ``_salt`` value of its key."""
        return self._salted(
            summaries, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        with_salt_counts = rows.join(
            broadcast(self.salts), self.bucket == col("_bucket"), "left"
        )
        salted = with_salt_counts.withColumn(
            "_salt", salt_fn(coalesce("_salts", lit(1)))
        )
        return salted.drop(*self.salts.columns)


def join_summaries(
    rows: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    salting: HotKeySalting | None = None,
) -> DataFrame:
    """Left-join ``summaries`` to ``rows`` on ``keys`` using null-safe equality.

    A plain join would reuse the partitioning of the aggregation that produced ``summaries``,
    and adaptive query execution (AQE) cannot split a skewed partition of such a join. The
    null-safe join reshuffles the small side, after which Spark broadcasts it if its measured
    size allows and otherwise splits skewed partitions. Skew detection uses compressed bytes, so
    it can miss many similar rows; pass ``salting`` to spread known hot keys regardless.
    """
    if salting:
        return join_summaries(
            salting.dealt(rows), salting.copied(summaries), (*keys, "_salt")
        ).drop("_salt")
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    joined = rows.join(
        summaries.withColumnsRenamed(key_aliases), join_condition, "left"
    )
    return joined.drop(*key_aliases.values())


def variable_width_bytes(rows: DataFrame) -> Column:
    """Return the total size in bytes of each row's string and binary columns."""
    variable_width_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    return sum((zeroifnull(octet_length(name)) for name in variable_width_cols), lit(0))


def is_broadcastable(summaries: DataFrame, copies: int = 1) -> bool:
    """Check whether a materialised or cached DataFrame with a flat schema is small enough to broadcast.

    ``copies`` is the factor by which its data will be replicated before the join.
    """
    row_bytes = variable_width_bytes(summaries) + 8 * (len(summaries.columns) + 1)
    (total_bytes,) = summaries.agg(zeroifnull(F.sum(row_bytes))).first()
    max_bytes = int(
        summaries.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return total_bytes * copies < max_bytes


def broadcast_if_small(summaries: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised or cached DataFrame if it ``is_broadcastable``."""
    return broadcast(summaries) if is_broadcastable(summaries) else summaries


def materialise_for_join(summaries: DataFrame) -> DataFrame:
    """Materialise ``summaries`` and broadcast it if small, to avoid shuffling the other join side.

    AQE only learns that one side is small after it has started shuffling the other.
    """
    return broadcast_if_small(materialise(summaries, "summaries"))


def with_group_summary(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row without moving a whole group into one partition."""
    return join_summaries(
        rows, rows.groupBy(*keys).agg(*alias_columns(aggregates)), keys
    )


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, plus ``aggregates`` over all its rows."""
    other_cols = [
        name for name in rows.columns if name not in keys and name not in version_cols
    ]
    latest = F.max(struct(*version_cols, *other_cols)).alias("_latest")
    aggregated = rows.groupBy(*keys).agg(latest, *alias_columns(aggregates))
    return aggregated.select(*keys, "_latest.*", *aggregates).select(
        *rows.columns, *aggregates
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def caches() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists a DataFrame until the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))
