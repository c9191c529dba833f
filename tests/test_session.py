"""Tests for job working directories. A running session cannot change its shared folder, so these use fake sessions."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass
from types import SimpleNamespace

import pytest

from tidemark.session import (
    SHARED_FOLDER_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    _shuffle_cleanup,
    new_shared_path,
    clone_session,
    get_shared_folder,
)


@dataclass
class FakeSparkContext:
    master: str
    checkpoint_dir: str | None = None

    def getCheckpointDir(self) -> str | None:
        return self.checkpoint_dir

    def setCheckpointDir(self, folder: str) -> None:
        self.checkpoint_dir = folder


def session(master: str, shared_folder: str | None = None) -> SimpleNamespace:
    return SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: shared_folder},
        sparkContext=FakeSparkContext(master),
    )


def test_new_shared_path_uses_configured_folder():
    path = new_shared_path(session("yarn", "hdfs://cluster/shared/"), "job")
    assert path.startswith("hdfs://cluster/shared/tidemark/job-")


def test_cluster_requires_shared_folder_setting():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_shared_path(session("yarn"), "job")


def test_local_mode_reuses_one_temporary_folder(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    local_session = session("local[2]")
    assert (
        get_shared_folder(local_session)
        == get_shared_folder(local_session)
        == str(next(tmp_path.iterdir()))
    )


def test_clone_session_inherits_settings_and_applies_overrides(spark):
    first = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    second = clone_session(first, {"spark.sql.ansi.enabled": "false"})
    assert [
        s.conf.get("spark.sql.shuffle.partitions") for s in (spark, first, second)
    ] == ["8", "3", "3"]
    assert [s.conf.get("spark.sql.ansi.enabled") for s in (first, second)] == [
        "true",
        "false",
    ]


def test_overlapping_writes_restore_shuffle_cleanup_setting(spark):
    cloned_session = clone_session(spark, {SHUFFLE_CLEANUP_SETTING: "false"})
    with _shuffle_cleanup(cloned_session):
        assert cloned_session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"

    cloned_session.conf.unset(SHUFFLE_CLEANUP_SETTING)
    contexts = [_shuffle_cleanup(cloned_session) for _ in range(2)]
    observed_values = []
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
        observed_values.append(cloned_session.conf.get(SHUFFLE_CLEANUP_SETTING, None))
    assert observed_values == ["true", None]
