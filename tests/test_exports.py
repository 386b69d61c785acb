"""Fault-injection tests for export commits (via a manifest) and workbook commits (via Spark's commit protocol)."""

import shutil
import time
import uuid
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest

from adsift.sources import storage
from adsift.sources.storage import CorruptExportError, Export, Folder, publishing
from tests.brute_force import files
from tests.support import assert_same_rows


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


def to_local_path(path):
    return Path(str(path).removeprefix("file:"))


def inject_crash_at_step(patch, step, like_an_object_store=False):
    """Crash after `step` file system operations. Optionally emulate object store moves with per-file copy and delete."""
    step_counter = count()

    def with_crash_injection(operation):
        def wrapper(*args):
            if next(step_counter) == step:
                raise SimulatedCrash
            return operation(*args)

        return wrapper

    def copy_then_delete(source, target):
        source, target = to_local_path(source), to_local_path(target)
        source_files = (
            [source]
            if source.is_file()
            else [file for file in source.rglob("[!.]*") if file.is_file()]
        )
        for file in source_files:
            with_crash_injection(copy_file)(file, target / file.relative_to(source))
        for file in source_files:
            with_crash_injection(file.unlink)()
        if source.is_dir():
            shutil.rmtree(source)

    def copy_file(file, target):
        target.parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(file, target)

    for method_name in ("touch", "write_text", "move_to"):
        patch.setattr(
            Folder, method_name, with_crash_injection(getattr(Folder, method_name))
        )
    if like_an_object_store:
        patch.setattr(Folder, "move_to", copy_then_delete)


def publish_sample_export(target, label):
    """Publish two files with the same names and sizes in every export, plus one unique to this export."""
    with publishing(target) as staging:
        for name in ("a", "sub/b", label):
            (to_local_path(staging) / name).parent.mkdir(parents=True, exist_ok=True)
            (to_local_path(staging) / name).write_text(label)


def read_committed_files(target):
    return [to_local_path(path).read_text() for path in Export(target).files()]


@pytest.mark.parametrize("like_an_object_store", [False, True])
def test_publish_is_atomic_at_every_crash_point(
    spark, tmp_path, monkeypatch, like_an_object_store
):
    snapshots = []
    for step in count():
        target = Folder(spark.sparkContext, str(tmp_path / f"{step}/feed"))
        publish_sample_export(target, "old")
        with monkeypatch.context() as patch:
            inject_crash_at_step(patch, step, like_an_object_store)
            try:
                publish_sample_export(target, "new")
                break
            except SimulatedCrash:
                snapshots.append(read_committed_files(target))
        publish_sample_export(target, "end")
        disk_contents = [
            file.read_text()
            for file in to_local_path(target).rglob("*")
            if file.is_file()
        ]
        assert read_committed_files(target) == disk_contents == ["end"] * 3
    assert snapshots[:2] == [["old"] * 3] * 2
    assert snapshots[2:] == [["new"] * 3] * (len(snapshots) - 2) and len(snapshots) >= (
        14 if like_an_object_store else 6
    )


def test_partitioned_table_is_readable_after_partial_move(spark, output, monkeypatch):
    target = Folder(spark.sparkContext, str(output / "store"))
    df = spark.range(6, numPartitions=1)
    inject_crash_at_step(monkeypatch, 10, like_an_object_store=True)
    with pytest.raises(SimulatedCrash), publishing(target) as staging:
        df.selectExpr("id", "int(id % 3) AS part").write.partitionBy("part").parquet(
            str(staging / "rows")
        )
    assert len({str(target) in path for path in Export(target).files()}) == 2
    assert_same_rows(
        Export(target).table(spark, "rows", "id bigint, part int"),
        [(n, n % 3) for n in range(6)],
    )


def test_export_ignores_untracked_files_and_raises_on_modified_files(spark, output):
    target = Folder(spark.sparkContext, str(output / "feed"))
    publish_sample_export(target, "old")
    (output / "feed/stray").write_text("stray")
    assert read_committed_files(target) == ["old"] * 3
    (output / "feed/sub/b").write_text("o")
    with pytest.raises(CorruptExportError, match="sub/b"):
        Export(target).files()


def sheet(file, *values):
    return pa.record_batch(
        {
            "file": [file] * len(values),
            "header": [["id"]] * len(values),
            "cells": list(zip(values)),
        }
    )


@pytest.mark.parametrize(
    "few_files", [0, storage.FEW_FILES], ids=["by Spark", "one by one"]
)
def test_spark_and_sequential_listing_return_same_files(
    spark, output, monkeypatch, few_files
):
    expected = {"a.xlsx": 1, "day=1%2F2/b c.xlsx": 2, "_day=3/ü#.xlsx": 3}
    for name, size in (
        expected | {"_SUCCESS": 4, ".hidden": 5, "_drafts/d.xlsx": 6, "empty.xlsx": 0}
    ).items():
        (output / name).parent.mkdir(parents=True, exist_ok=True)
        (output / name).write_bytes(bytes(size))
    monkeypatch.setattr(storage, "FEW_FILES", few_files)
    assert Folder(spark.sparkContext, str(output)).file_sizes() == expected
