"""Schema profiling of the fields observed in JSON payloads, whether declared or not."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from gaugeline.functions.columns import let
from gaugeline.functions.payloads import PayloadFormat, parse_map, decode_utf8
from gaugeline.operators.relational import join_summaries
from gaugeline.session import materialise

ABSENT_TYPE = "absent"
# Parsing values as text loses their type, so every JSON string is first prefixed with "s".
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_MARKED = '"s$1"'
# Maps a value's first character, after prefixing, to its type. Excludes nulls and numbers.
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def profile_json_fields(
    feeds: Mapping[str, tuple[DataFrame, PayloadFormat]],
) -> DataFrame:
    """Count records and senders per feed, top-level field and JSON type, with first and last seen.

    Declared fields that are missing from an object have the type ``absent``.
    """
    field_dfs = (
        _fields(records, [field.name for field in payload_format]).withColumn(
            "feed", lit(feed)
        )
        for feed, (records, payload_format) in feeds.items()
    )
    counts = (
        reduce(DataFrame.unionByName, field_dfs)
        .groupBy("feed", "field_name", "json_type", "is_declared")
        .agg(
            count("*").alias("records"),
            count_distinct("msg_key").alias("senders"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            count_if(col("_place") == 0).alias("_objects"),
        )
    )
    counts = materialise(counts, "field-counts")
    # Safe to broadcast: there is only one row per feed.
    totals = broadcast(counts.groupBy("feed").agg(F.sum("_objects").alias("_total")))
    share = (col("records") / col("_total")).alias("feed_share")
    return join_summaries(counts, totals, ("feed",)).select(
        *counts.columns[:5], share, "senders", "first_seen", "last_seen"
    )


def _fields(records: DataFrame, declared_names: list[str]) -> DataFrame:
    def describe_fields(body: Column) -> Column:
        names = map_keys(body)
        values = map_values(body)
        prefixed_declared = lit([f"s{name}" for name in declared_names])

        def get_last_value(name: Column) -> Column:
            return element_at(values, -array_position(reverse(names), name).cast("int"))

        def build_entry(name: Column, json_type: Column) -> Column:
            field_name = substr(name, lit(2))
            return struct(field_name.alias("field_name"), json_type.alias("json_type"))

        distinct_names = array_distinct(names)
        last_values = when(size(distinct_names) == size(names), values).otherwise(
            transform(distinct_names, get_last_value)
        )
        return concat(
            zip_with(
                distinct_names,
                last_values,
                lambda name, value: build_entry(name, _infer_json_type(value)),
            ),
            transform(
                array_except(prefixed_declared, names),
                lambda name: build_entry(name, lit(ABSENT_TYPE)),
            ),
        )

    body = parse_map(
        regexp_replace(decode_utf8("payload"), _JSON_STRING, _MARKED), "string"
    )
    entries = posexplode(let(body, describe_fields)).alias("_place", "_entry")
    fields = records.select("msg_key", "received_at", entries).select("*", "_entry.*")
    return fields.withColumn("is_declared", col("field_name").isin(declared_names))


def _infer_json_type(text: Column) -> Column:
    json_type = when(text.isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(text.startswith(first_char), type_name)
    return json_type.otherwise("number")
