"""Tests for the batch size limit that bounds Python worker memory. All texts are synthetic."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeline.llm.documents import flat_map_batches
from gaugeline.llm.memory import SMALL_BATCH_CONF, use_small_batches
from tests.llm.corpus import create_documents_df


def test_pipeline_stage_limits_worker_batch_bytes(session):
    corpus_pipeline.remove_repeated_lines(session, create_documents_df(session, []), "")
    docs_df = session.range(400, numPartitions=1).selectExpr(
        "repeat('word ', 20000) AS text"
    )
    batch_sizes_df = flat_map_batches(
        docs_df,
        lambda batch: [np.array([batch.nbytes])],
        "bytes long",
        slice_bytes=2**30,
    )
    total_bytes, max_batch_bytes = batch_sizes_df.agg(
        F.sum("bytes"), F.max("bytes")
    ).first()
    assert total_bytes >= 40_000_000 and max_batch_bytes < 9_000_000


def test_preserves_user_configured_batch_size(session):
    (conf_key,) = SMALL_BATCH_CONF
    session.conf.set(conf_key, "1m")
    use_small_batches(session)
    assert session.conf.get(conf_key) == "1m"
