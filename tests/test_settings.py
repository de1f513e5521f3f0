"""Tests for settings validation and session configuration, including the shared folder."""

from datetime import timedelta
from types import SimpleNamespace

import pytest

from gaugeline.session import (
    SHARED_FOLDER_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    default_settings,
    materialise,
    get_parallelism,
    get_shared_folder,
)
from gaugeline.settings import Chart, ForestSettings, LatenessPolicy, Run
from gaugeline.streaming.cooldown import Cooldown
from gaugeline.streaming.silence import SilenceDetector


@pytest.mark.parametrize(
    ("kind", "arguments", "complaint"),
    [
        (Chart, {"keys": ()}, "key column"),
        (Chart, {"keys": ("a",), "slide": timedelta(0)}, "slide"),
        (Chart, {"keys": ("a",), "slide": timedelta(hours=1)}, "slide"),
        (LatenessPolicy, {"clock": "wall"}, "clock"),
        (ForestSettings, {"trees": 0}, "one tree"),
        (ForestSettings, {"trees": 10_000}, "at most"),
        (ForestSettings, {"contamination": 1}, "contamination"),
        (Run, {"checkpoint": "progress", "start": "yesterday"}, "start policy"),
        (Cooldown, {"period": timedelta(0)}, "positive"),
        (SilenceDetector, {"tolerated": timedelta(0)}, "positive"),
    ],
)
def test_invalid_settings_raise_value_error(kind, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        kind(**arguments)


def test_materialise_writes_to_shared_folder(session):
    files = materialise(session.range(3), "numbers").inputFiles()
    assert files
    assert all(
        f"{session.conf.get(SHARED_FOLDER_SETTING)}/numbers-" in path for path in files
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_parallelism_is_capped_in_local_mode(session):
    cores = session.sparkContext.defaultParallelism
    assert get_parallelism(session) == 2
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, "5000")
    assert get_parallelism(session) == 2 * cores
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    assert get_parallelism(session) == cores


def test_default_settings_preserve_user_config_and_are_unset_on_exit(session):
    session.conf.set("spark.example.chosen", "by the user")
    with default_settings(
        session, {"spark.example.chosen": "default", "spark.example.open": "1"}
    ):
        assert session.conf.get("spark.example.chosen") == "by the user"
        assert session.conf.get("spark.example.open") == "1"
    assert session.conf.get("spark.example.open", None) is None
