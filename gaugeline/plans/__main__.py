"""Run a predefined query: ``python -m gaugeline.plans <query> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from gaugeline.plans.catalog import QUERIES, get_query_description
from gaugeline.session import build_session
from gaugeline.sources.folders import Location, write_parquet


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and write its result as Parquet, or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    query_name, data_dir, output_path = (
        options.pop(key) for key in ("query", "data", "output")
    )
    spark = spark or build_session(f"gaugeline-{query_name}")
    result = QUERIES[query_name](spark, data_dir, **options)
    if output_path:
        write_parquet(result, Location(spark, output_path))
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per extra query parameter."""
    parser = argparse.ArgumentParser(
        prog="gaugeline.plans",
        description="Run a query over a folder of Parquet tables.",
    )
    subparsers = parser.add_subparsers(dest="query", metavar="query", required=True)
    converters = {datetime: _parse_timestamp, date: date.fromisoformat}
    for name, query in QUERIES.items():
        summary = get_query_description(name).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(query)
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else rows are shown"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converters.get(type(parameter.default), str),
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


if __name__ == "__main__":
    main()
