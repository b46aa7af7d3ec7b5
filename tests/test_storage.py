"""Tests for versioned outputs, the checkpoint directory and session settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from holdfast import files
from holdfast.errors import DataError, HoldfastError, MissingInputError
from holdfast.execution import collect_bounded, get_checkpoint_dir, staging
from holdfast.session import temporary_settings
from holdfast.sources.tables import read_table
from holdfast.sources.versions import BatchStore, Versions, resolve_output_location


def publish(store, text):
    with store.publish() as version_dir:
        files.write_text(store.spark, f"{version_dir}/note", text)


def read_version_notes(store):
    return [
        (version, Path(path, "note").read_text())
        for version, path in store.newest_first()
    ]


def test_publish_adds_new_version_and_retains_previous(spark, output):
    store = Versions(spark, output)
    assert store.folder() is None
    publish(store, "first")
    publish(store, "second")
    assert read_version_notes(store) == [(1, "second"), (0, "first")]


def test_interrupted_publish_commits_no_version(spark, output):
    store = Versions(spark, output)
    publish(store, "whole")
    with pytest.raises(InterruptedError), store.publish() as version_dir:
        files.write_text(spark, f"{version_dir}/note", "half")
        raise InterruptedError
    assert read_version_notes(store) == [(0, "whole")]
    publish(store, "retried")
    assert read_version_notes(store) == [(1, "retried"), (0, "whole")]


def test_batch_store_uses_latest_replay_and_ignores_interrupted_batch(spark, output):
    batches = BatchStore(spark, output)
    for attempt in ("first", "replayed"):
        publish(batches[7], attempt)
    with pytest.raises(InterruptedError), batches[8].publish() as version_dir:
        files.write_text(spark, f"{version_dir}/note", "half")
        raise InterruptedError
    assert (batches.newest(), Path(batches[7].folder(), "note").read_text()) == (
        7,
        "replayed",
    )


def test_staged_files_are_deleted_on_context_exit(spark):
    with pytest.raises(InterruptedError), staging(spark) as stage:
        paths = stage(spark.range(3)).inputFiles()
        assert files.exists(spark, paths[0])
        raise InterruptedError
    assert not files.exists(spark, paths[0])


def test_missing_table_error_includes_table_name(spark, data):
    with pytest.raises(MissingInputError, match="the table access_log"):
        read_table(spark, data.path, "access_log")


def test_default_output_is_unique_path_under_checkpoint_dir(spark):
    first, second = (resolve_output_location(spark, None, "job") for _ in range(2))
    assert first != second
    assert second.startswith(get_checkpoint_dir(spark))


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(HoldfastError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session(None))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(DataError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_temporary_settings_restores_previous_values(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with temporary_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "true"]
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
