"""Tests for crash recovery when publishing output, and for the shared checkpoint directory."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import stop_at_move, tuples
from tillbook.sources import folders, paths, scratch


def _publish(spark, output_dir: Path, **contents: str) -> None:
    with folders.publishing(spark, str(output_dir)) as staging_dir:
        for name, text in contents.items():
            Path(staging_dir, name).mkdir(parents=True)
            Path(staging_dir, name, "data").write_text(text)


def _read_contents(spark, output_dir: Path) -> dict[str, str]:
    names = paths.list_entries(spark, str(output_dir))
    return {name: (output_dir / name / "data").read_text() for name in names}


def test_interrupted_publish_is_all_or_nothing_after_recovery(spark, tmp_path):
    old = {"a": "old", "b": "old", "other": "old"}
    new = {"a": "new", "b": "new", "c": "new"}
    for n_moves in count():
        output_dir = tmp_path / str(n_moves)
        _publish(spark, output_dir, **old)
        try:
            with stop_at_move(n_moves):
                _publish(spark, output_dir, **new)
        except InterruptedError:
            folders.finish_publishing(spark, str(output_dir))
            assert _read_contents(spark, output_dir) == (old | new if n_moves else old)
        else:
            break
    assert n_moves > len(new)
    assert _read_contents(spark, output_dir) == old | new


def test_publish_backs_up_replaced_entries(spark, tmp_path):
    _publish(spark, tmp_path, a="old")
    _publish(spark, tmp_path, a="new")
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/old/a/data")] == [
        "old"
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert sorted(tuples(materialized_df)) == [(0,), (1,), (2,)]
    checkpoint_dir = paths.absolute_path(spark, scratch.get_checkpoint_dir(spark))
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_stored_batch_deletes_files_on_exit(spark):
    with scratch.stored_batch(spark.range(3), spark) as batch_df:
        files = batch_df.inputFiles()
        assert files and batch_df.count() == 3
    assert not any(paths.exists(spark, path) for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"
