"""Tests for file system operations on job output."""

from threading import Barrier

import pytest

from duecall.sources import filesystem
from duecall.sources.filesystem import FileSystem


def test_requests_run_concurrently_and_preserve_result_order(spark, tmp_path):
    barrier = Barrier(4, timeout=10)

    def request(number):
        barrier.wait()
        return -number

    assert FileSystem.at(spark, str(tmp_path)).each(request, range(8)) == [
        -n for n in range(8)
    ]


def test_batch_move_propagates_single_failure(spark, tmp_path):
    for name in ("a", "b", "taken"):
        (tmp_path / name).write_text(name)
    fs = FileSystem.at(spark, str(tmp_path))
    moves = {f"{tmp_path}/a": f"{tmp_path}/free", f"{tmp_path}/b": f"{tmp_path}/taken"}
    with pytest.raises(FileExistsError):
        fs.each(fs.move, moves.keys(), moves.values())
    assert (tmp_path / "taken").read_text() == "taken"


def test_cluster_rejects_directory_not_mounted_on_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "is_single_machine", lambda spark: False)
    fs = FileSystem.at(spark, str(tmp_path))
    fs.require_shared(str(tmp_path))
    with pytest.raises(Exception, match="not mounted on every executor"):
        fs.require_shared(str(tmp_path / "elsewhere"))
