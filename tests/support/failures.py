"""Fault injection helpers for crash recovery tests."""

from pathlib import Path

import pytest


def fail_once(
    monkeypatch: pytest.MonkeyPatch, table_cls: type, method: str, table_name: str
) -> None:
    """Patch ``method`` to fail the first time it is called on the table ``table_name``."""
    original = getattr(table_cls, method)

    def inject_failure(table, *args):
        if table.path.endswith(table_name):
            monkeypatch.setattr(table_cls, method, original)
            raise InterruptedError(table_name)
        return original(table, *args)

    monkeypatch.setattr(table_cls, method, inject_failure)


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete each stream's latest commit file to simulate a crash just after its last write."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
