"""Find groups of devices that repeatedly alert in the same minutes.

Two devices are linked if they share alert minutes on at least two dates. A plant-wide event puts
every device into one minute, so the pairwise self-join is limited to *sparse* minutes, whose
device count is under a threshold. Devices with an identical set of *dense* minutes are collapsed
into one *profile*. Links between profiles are counted in blocks, and only spanning edges are kept.
The result is exact for any threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from gaugeline.functions.columns import alias_columns, floor_divide
from gaugeline.functions.times import DAY, MINUTE, floor_time, utc_date
from gaugeline.operators.components import connected_components
from gaugeline.operators.relational import join_summaries, with_group_summary
from gaugeline.session import materialise

MAX_SPARSE_MINUTE_DEVICES = 32
PROFILES_PER_BLOCK = 1024


def find_linked_device_groups(
    alerts: DataFrame, quiet_devices: int = MAX_SPARSE_MINUTE_DEVICES
) -> DataFrame:
    """Return each device with its group ID, group size and number of direct links.

    The group ID is the group's minimum device ID. Minutes with at most ``quiet_devices``
    alerting devices are treated as sparse.
    """
    minutes = alerts.select(
        "device_id", floor_time("event_time", MINUTE).alias("minute")
    )
    device_minutes = materialise(_with_device_count(minutes.distinct()), "presence")
    sparse_df = device_minutes.filter(col("_attendance").between(2, quiet_devices))
    dense_df = device_minutes.filter(col("_attendance") > quiet_devices).drop(
        "_attendance"
    )
    sparse_pairs = _find_cooccurrences(sparse_df).filter(col("a") != col("b"))
    if dense_df.isEmpty():
        links = _to_unit_weight_edges(sparse_pairs.filter(_spans_multiple_dates()))
    else:
        profiles = _DeviceProfiles(dense_df)
        links = profiles.links().unionByName(profiles.further_links(sparse_pairs))
    links = materialise(links, "links")

    roots = connected_components(links.select("a", "b")).toDF("device_id", "group_id")
    degrees = links.groupBy(col("a").alias("device_id")).agg(
        F.sum("links").alias("links")
    )
    devices = (
        device_minutes.select("device_id")
        .distinct()
        .join(roots, "device_id", "left")
        .join(degrees, "device_id", "left")
        .withColumn("group_id", coalesce("group_id", "device_id"))
    )
    return with_group_summary(devices, ("group_id",), group_size=count("*")).select(
        "device_id", "group_id", "group_size", zeroifnull("links").alias("links")
    )


class _DeviceProfiles:
    """Devices grouped by identical sets of dense minutes, represented by the minimum device ID.

    Links are returned as edges from ``a`` to ``b`` that span each device group. The ``links``
    column is the edge's contribution to the degree of ``a``.
    """

    def __init__(self, dense_df: DataFrame) -> None:
        # The number of minutes collected per device is bounded by the time range.
        sorted_minutes = array_sort(collect_list("minute")).alias("_minutes")
        members = with_group_summary(
            dense_df.groupBy("device_id").agg(sorted_minutes),
            ("_minutes",),
            profile=F.min("device_id"),
            _members=count("*"),
        )
        self._members = materialise(members.drop("_minutes"), "profiles")
        self._leaders = self._members.filter(col("device_id") == col("profile"))
        self._presence = dense_df.join(self._leaders, "device_id", "left_semi")

    def links(self) -> DataFrame:
        """Return the links established by dense minutes alone."""
        date_ranges = with_group_summary(
            self._presence, ("device_id",), **_date_range_aggregates()
        )
        multi_date_df = materialise(
            date_ranges.filter(_spans_multiple_dates()), "lasting-profiles"
        )
        profile_edges = materialise(self._partners(multi_date_df), "profile-links")
        # A multi-date profile links to itself, so subtract 1 to exclude each device's self-link.
        degrees = (
            profile_edges.groupBy("a").agg(F.sum("links") - 1).toDF("profile", "links")
        )
        member_edges = (
            join_summaries(self._members, degrees, ("profile",))
            .filter(col("links").isNotNull())
            .select(col("device_id").alias("a"), col("profile").alias("b"), "links")
        )
        return member_edges.unionByName(profile_edges.withColumn("links", lit(0)))

    def _partners(self, multi_date_df: DataFrame) -> DataFrame:
        """Return spanning edges between linked profiles; ``links`` sums neighbours' member counts.

        Profiles can only be linked within a connected component of the shared-minute graph. Each
        component is hash-partitioned into blocks, and each pair of blocks (a tile) is compared
        in one task, without emitting the individual profile pairs.
        """
        shared_minute_edges = with_group_summary(
            multi_date_df, ("minute",), _first=F.min("device_id")
        )
        components = connected_components(
            shared_minute_edges.select("device_id", "_first")
        )
        minutes = collect_list(floor_divide(unix_seconds("minute"), 60)).alias(
            "_minutes"
        )
        profiles = (
            multi_date_df.groupBy("device_id")
            .agg(minutes)
            .join(self._leaders.select("device_id", "_members"), "device_id")
            .join(components.toDF("device_id", "_circle"), "device_id", "left")
            .withColumn("_circle", coalesce("_circle", "device_id"))
        )
        num_blocks = ceil(count("*") / PROFILES_PER_BLOCK)
        tiles = (
            with_group_summary(profiles, ("_circle",), _parts=num_blocks)
            .withColumn("_part", pmod(xxhash64("device_id"), "_parts"))
            .withColumn("_other", explode(sequence(lit(0), col("_parts") - 1)))
            .withColumn("_low", least("_part", "_other"))
            .withColumn("_high", greatest("_part", "_other"))
            .groupBy("_circle", "_low", "_high")
        )
        edges = tiles.applyInArrow(
            _compare_profiles, "a string, b string, links bigint"
        )
        return edges.groupBy("a", "b").agg(F.sum("links").alias("links"))

    def further_links(self, sparse_pairs: DataFrame) -> DataFrame:
        """Return the additional links established only once sparse minutes are included."""
        pairs = sparse_pairs
        profile_cols = ("_of_a", "_of_b")
        for device_col, profile_col in zip("ab", profile_cols, strict=True):
            profiles = self._members.select("device_id", "profile").toDF(
                device_col, profile_col
            )
            pairs = join_summaries(pairs, profiles, (device_col,))
        dense_date_ranges = (
            pairs.select(*profile_cols)
            .distinct()
            .join(self._presence.toDF("_of_a", "minute"), "_of_a")
            .join(self._presence.toDF("_of_b", "minute"), ["_of_b", "minute"])
            .groupBy(*profile_cols)
            .agg(*alias_columns(_date_range_aggregates()))
            .toDF(*profile_cols, "_first", "_last")
        )
        combined_range = {
            "first_date": least("first_date", "_first"),
            "last_date": greatest("last_date", "_last"),
        }
        unlinked = join_summaries(pairs, dense_date_ranges, profile_cols).filter(
            col("_first").eqNullSafe(col("_last"))
        )
        return _to_unit_weight_edges(
            unlinked.withColumns(combined_range).filter(_spans_multiple_dates())
        )


def _with_device_count(device_minutes: DataFrame) -> DataFrame:
    return with_group_summary(device_minutes, ("minute",), _attendance=count("*"))


def _date_range_aggregates() -> dict[str, Column]:
    return {
        "first_date": utc_date(F.min("minute")),
        "last_date": utc_date(F.max("minute")),
    }


def _spans_multiple_dates() -> Column:
    return col("first_date") < col("last_date")


def _to_unit_weight_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b", lit(1).alias("links"))


def _find_cooccurrences(sparse_df: DataFrame) -> DataFrame:
    """Return the first and last date on which devices ``a`` and ``b`` share a sparse minute."""
    left, right = (
        sparse_df.select("minute", col("device_id").alias(name)) for name in "ab"
    )
    return (
        left.join(right, "minute")
        .groupBy("a", "b")
        .agg(*alias_columns(_date_range_aggregates()))
    )


def _compare_profiles(tile: pa.Table) -> pa.Table:
    """Return each profile's component root within the tile and its neighbours' member count."""
    tile = tile.sort_by("device_id").combine_chunks()
    minute_lists = tile["_minutes"].chunk(0)
    row_indices = minute_lists.value_parent_indices().to_numpy()
    minutes = minute_lists.flatten().to_numpy()
    dates = minutes // (DAY // MINUTE)
    seen, linked = np.zeros((2, len(tile), len(tile)), bool)
    for date in np.unique(dates):
        _, col_indices = np.unique(minutes[dates == date], return_inverse=True)
        incidence = np.zeros((len(tile), col_indices.max() + 1), np.float32)
        incidence[row_indices[dates == date], col_indices] = 1
        cooccurs = incidence @ incidence.T > 0
        linked |= seen & cooccurs
        seen |= cooccurs

    labels = np.arange(len(tile), dtype=np.int32)
    while not np.array_equal(
        new_labels := np.where(linked, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels[new_labels]
    if tile["_low"][0] != tile["_high"][0]:
        # Avoid double counting: pairs within a block are counted by that block's diagonal tile.
        block_ids = tile["_part"].to_numpy()
        linked &= block_ids[:, None] != block_ids
    device_ids = tile["device_id"]
    link_counts = linked @ tile["_members"].to_numpy()
    return pa.table(
        {"a": device_ids, "b": device_ids.take(labels), "links": link_counts}
    )
