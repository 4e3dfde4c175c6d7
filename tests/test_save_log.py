"""Tests for the I/O cost of a task's journal writes on a mounted file system."""

from types import SimpleNamespace

from aftertaste.sources import journal


def test_journal_writer_opens_file_once_and_flushes_every_save(tmp_path, monkeypatch):
    handles = []
    monkeypatch.setattr(
        journal.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    monkeypatch.setattr(
        journal,
        "open",
        lambda *args: handles.append(open(*args)) or handles[-1],
        raising=False,
    )
    writer = journal.JournalWriter(tmp_path.as_uri())
    for n_saves in range(1, 4):
        writer.save([{"doc_id": n_saves}])
        assert [
            len(path.read_text().splitlines()) for path in tmp_path.rglob("*.log")
        ] == [n_saves]
    del writer
    assert [handle.closed for handle in handles] == [True]
