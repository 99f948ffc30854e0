"""Access to the DuckDB reference SQL kept beside the jobs.

Each ``<job>.sql`` file beside the batch jobs (this folder) and the streaming
jobs states, over the same tables
registered as views under their names, what the job of that name returns.
The test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def reference_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)


def names_with_reference_sql() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
