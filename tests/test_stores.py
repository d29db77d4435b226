"""Tests for stored tables under replays, crashes and compaction, and for the shared folder."""

import random
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from ebbline.session import run_in_parallel
from ebbline.sources.files import publish_json, read_json
from ebbline.sources.workspace import (
    materialize,
    materialized,
    output_folder,
    scratch_scope,
    shared_folder,
)


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    publish_json(spark, f"{tmp_path}/note", {"writer": 1})
    with pytest.raises(FileExistsError):
        publish_json(spark, f"{tmp_path}/note", {"writer": 2})
    assert read_json(spark, f"{tmp_path}/note") == {"writer": 1}


def test_materialized_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        path = Path(urlparse(df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(urlparse(shared_folder(spark)).path) and path.exists()
        )
    assert not path.exists()


def test_default_output_folder_is_unique_per_run(spark):
    assert output_folder(spark, None, "job") != output_folder(spark, None, "job")


def test_cluster_never_uses_node_local_folder(monkeypatch):
    monkeypatch.setenv("EBBLINE_LOCAL_DIR", "/only/here")
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(sparkContext=fake_context, conf={})
    fake_spark.conf["spark.sql.warehouse.dir"] = "hdfs:///house"
    assert shared_folder(fake_spark).startswith("hdfs:///house/")
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(fake_spark) == "hdfs:///shared"
    assert output_folder(fake_spark, None, "job").startswith("hdfs:///house/")
    fake_context.master = "local[2]"
    assert output_folder(fake_spark, None, "job").startswith("/only/here/")


def test_scratch_scope_deletes_only_its_own_and_child_thread_tables(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_in_parallel(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert existing_path.exists() and not any(path.exists() for path in scoped_paths)
