"""Test that scratch tables restore the session config and clean up the shared directory."""

import pytest

from basketcast.llm.scratch import (
    BROADCAST_THRESHOLD_KEY,
    AQE_BROADCAST_THRESHOLD_KEY,
    scratch_tables,
)
from basketcast.sources.files import exists


def test_overlapping_contexts_restore_config_only_after_last_exit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "3m")
    original_conf = session.conf.getAll
    first = scratch_tables(session)
    second = scratch_tables(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(BROADCAST_THRESHOLD_KEY) == "-1"
        assert session.conf.get(AQE_BROADCAST_THRESHOLD_KEY) == "3m"
    assert session.conf.getAll == original_conf


def test_restores_config_and_deletes_tables_on_failure(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), scratch_tables(session) as materialize:
        (path,) = materialize(session.range(3, numPartitions=1)).inputFiles()
        assert exists(session, path)
        raise InterruptedError
    assert not exists(session, path)
    assert session.conf.getAll == original_conf
