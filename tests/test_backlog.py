"""Tests for task isolation when bulk loading files. All files are synthetic."""

from pathlib import Path

import pyarrow as pa
import pytest
from hallscope.sinks import named_files
from hallscope.sinks.named_files import SharedFolder


def write_in_task(out_dir: Path, **contents: bytes) -> None:
    batch = pa.RecordBatch.from_pydict(
        {"name": list(contents), "body": list(contents.values())}
    )
    list(named_files._write_batches(out_dir.as_uri(), iter([batch])))


def test_each_task_uses_its_own_hidden_staging_dir_and_cleans_it_up(
    tmp_path, monkeypatch
):
    staged_paths = []
    original_publish = SharedFolder.publish

    def spy_publish(folder, temp_id, name):
        staged_paths.extend(tmp_path.glob(f".*/.{temp_id.hex}"))
        original_publish(folder, temp_id, name)

    monkeypatch.setattr(SharedFolder, "publish", spy_publish)
    write_in_task(tmp_path, same=b"1", other=b"2", longer=b"3", empty=b"")
    write_in_task(tmp_path, same=b"1", other=b"4", longer=b"33", empty=b"")
    assert len(staged_paths) == 6 and len({path.parent for path in staged_paths}) == 2
    written_files = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert written_files == {"same": b"1", "other": b"4", "longer": b"33", "empty": b""}


def test_failed_task_removes_only_its_own_staged_files(tmp_path):
    (tmp_path / "taken" / ".kept").mkdir(parents=True)
    with pytest.raises(OSError):
        write_in_task(tmp_path, first=b"1", taken=b"2")
    assert {path.name for path in tmp_path.rglob("*")} == {"first", "taken", ".kept"}
