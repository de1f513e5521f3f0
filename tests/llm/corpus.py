"""Small test corpora and reference implementations of shared logic. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Extra column names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = ("row", "id", "group", "count", "kept", "draw", "key", "a.b")


def get_dataset_dir(scale_factor: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def read_dataset_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        f"{get_dataset_dir(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def run_sql(statement: str, data_dir: str, *table_names: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def random_text(seed: object, word_count: int) -> str:
    """Generate ``word_count`` random words. Different seeds produce unrelated texts."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(word_count)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split(" ")
    for position in positions:
        words[position] = random_text((words[position], positions), 1)
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def create_documents_df(
    session: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return session.createDataFrame(
        pa.table({"doc_id": ids, "text": texts})
    ).repartition(partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, duplicate texts and a duplicate row."""
    duplicate_text = random_text("twice", 30)
    return [
        (1, None),
        (2, ""),
        (3, " \n\n... "),
        (4, duplicate_text),
        (5, duplicate_text),
        (6, random_text("repeated", 12)),
        (6, random_text("repeated", 12)),
        (None, random_text("nameless", 9)),
        (-7, random_text("long", 90_000) + "\n" + "x" * 3_000),
        (8, "É\0  漢字 🙂"),
    ]


def create_edge_case_df(session: SparkSession, *extra_columns: str) -> DataFrame:
    """Create a DataFrame of ``edge_case_rows`` with extra columns that each hold their own name."""
    extra_exprs = (
        f"'{name}' AS `{name}`" for name in (*COLLIDING_COLUMN_NAMES, *extra_columns)
    )
    return create_documents_df(session, edge_case_rows()).selectExpr("*", *extra_exprs)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return {
        row["doc_id"]: row[column] for row in collect_rows(df.select("doc_id", column))
    }


def preserves_extra_columns(rows: Sequence[dict]) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES)


def connected_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
