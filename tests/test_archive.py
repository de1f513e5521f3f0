"""Tests for the number of files written per archive partition. All payloads are synthetic."""

from pathlib import Path

import pytest

from gaugeline.plans.streams import anomaly_archive_chain
from gaugeline.session import get_shared_folder
from tests.awkward_tables import write_tables
from tests.small_tables import at, make_payload, to_sorted_tuples


def test_archive_writes_one_file_per_day_and_device_across_batches(session, tmp_path):
    messages = [
        (
            n,
            0,
            None,
            make_payload(at(n / 10), 900 if n % 100 == 50 else 5, "lone-kiln"),
            at(n / 10),
        )
        for n in range(600)
    ]
    counts_df = anomaly_archive_chain(
        session, write_tables(tmp_path, device_messages=messages)
    )
    assert to_sorted_tuples(counts_df, "device_id", "spc_entries") == [
        ("lone-kiln", 24)
    ]
    part_files = Path(get_shared_folder(session)).glob(
        "*/archive/year=*/*/*/*/device=lone-kiln/part-*"
    )
    assert len(list(part_files)) == 1
