from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from creelhouse.errors import MissingInputError
from creelhouse.session import (
    REPEATED_JSON_KEYS,
    allow_repeated_json_keys,
    get_shared_folder,
    new_work_path,
)
from creelhouse.storage import versions
from creelhouse.storage.scratch import ScratchSpace
from creelhouse.storage.versions import VersionedFolder
from tests.support.failures import InjectedFailure, read_all_files


def publish(target, rows, **options):
    with target.publish(rows=rows) as draft:
        draft.write("numbers", target.spark.range(rows), **options)
    return draft


def test_draft_is_not_visible_until_committed(spark, target):
    with target.publish(note="first") as draft:
        draft.write_all({"a": lambda: spark.range(1), "b": lambda: spark.range(2)})
        assert draft["b"].count() == 2
        assert target.current() is None
    assert target.require("a", "b").properties == {"note": "first"}


def test_write_all_waits_for_upstream_tables(spark, target):
    with target.publish() as draft:
        chained_builders = {
            f"t{n + 1}": partial(draft.__getitem__, f"t{n}") for n in range(15)
        }
        draft.write_all(
            {"t0": lambda: spark.range(3, numPartitions=1), **chained_builders}
        )
    assert target.require()["t15"].count() == 3


def test_write_all_raises_original_upstream_error(target):
    def fail():
        raise InjectedFailure

    with pytest.raises(InjectedFailure), target.publish() as draft:
        draft.write_all({"first": fail, "second": lambda: draft["first"]})


def test_failed_publish_is_rolled_back(spark, target):
    publish(target, 3)
    files_before = read_all_files(target.path)
    with pytest.raises(InjectedFailure), target.publish() as draft:
        draft.write("numbers", spark.range(5))
        raise InjectedFailure
    assert read_all_files(target.path) == files_before


def test_uncommitted_folder_from_killed_job_is_ignored(target):
    publish(target, 3)
    (Path(target.path) / "v0000000002-killed" / "numbers").mkdir(parents=True)
    assert target.require()["numbers"].count() == 3
    publish(target, 4)
    assert target.require()["numbers"].count() == 4


def test_only_overwritten_versions_are_superseded_and_remain_readable(target):
    first_version = publish(target, 1)
    publish(target, 2)
    publish(target, 4, append=True)
    assert target.require()["numbers"].count() == 6
    assert target.superseded() == [first_version.path]
    assert target.version(first_version.name)["numbers"].count() == 1


def test_repeated_appends_are_compacted(target, monkeypatch):
    monkeypatch.setattr(versions, "APPENDS_PER_MERGE", 3)
    published = [publish(target, row_count, append=True) for row_count in range(1, 11)]
    folder_counts = [len(version.tables["numbers"].versions) for version in published]
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert target.require()["numbers"].count() == sum(range(1, 11))


def test_require_reports_missing_tables(target):
    with pytest.raises(MissingInputError, match="nothing is published"):
        target.require()
    publish(target, 1)
    with pytest.raises(MissingInputError, match="lacks the tables letters"):
        target.require("numbers", "letters")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchSpace(spark, "short-lived") as scratch:
        saved_df, metrics = scratch.save_measuring(spark.range(5), added="sum(id)")
        assert (saved_df.count(), metrics) == (5, {"added": 10})
        assert list(shared_dir.glob("*/short-lived-*"))
    assert not list(shared_dir.glob("*/short-lived-*"))
    assert new_work_path(spark, "job") != new_work_path(spark, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.unset(REPEATED_JSON_KEYS)
    allow_repeated_json_keys(session)
    assert session.conf.get(REPEATED_JSON_KEYS) == "true"
    session.conf.set(REPEATED_JSON_KEYS, "false")
    allow_repeated_json_keys(session)
    assert session.conf.get(REPEATED_JSON_KEYS) == "false"


def test_replace_rows_rewrites_only_affected_buckets_and_drops_empty_ones(
    spark, target
):
    with target.publish() as first:
        first.write_buckets(
            "numbers", spark.range(40).selectExpr("id", "'old' AS age"), "id", 8
        )
    deleted_keys_df = first.read_buckets("numbers", [3]).select("id")
    updates_df = first.read_buckets("numbers", [5]).selectExpr(
        "min(id) AS id", "'new' AS age"
    )
    with target.publish() as second:
        second.replace_rows(
            "numbers", deleted_keys_df.union(updates_df.select("id")), updates_df
        )
    expected = [first.name] * 3 + [None, first.name, second.name] + [first.name] * 2
    assert target.require("numbers").tables["numbers"].buckets == expected
    counts_by_age = dict(target.require()["numbers"].groupBy("age").count().collect())
    assert counts_by_age == {"old": 39 - deleted_keys_df.count(), "new": 1}
    assert target.superseded() == []


def test_write_all_starts_no_new_tables_after_failure(spark, target):
    written_tables = []

    def record_and_fail(table):
        written_tables.append(table)
        raise InjectedFailure(table)

    with pytest.raises(InjectedFailure), VersionedFolder(
        spark, target.path, record_and_fail
    ).publish() as draft:
        draft.write_all(
            {"first": lambda: spark.range(3), "second": lambda: draft["first"]}
        )
    assert written_tables == ["first"]
