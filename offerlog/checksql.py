"""Reference SQL that states, in DuckDB's dialect, what a job returns.

Each ``<package>/sql/<job>.sql`` file beside the job's code computes the
job's result with its default parameters over the tables registered as
views under their own names.  The test suite compares the Spark jobs with
these statements.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = [_ROOT / "operators" / "sql", _ROOT / "plans" / "sql", _ROOT / "streaming" / "sql", _ROOT / "sinks" / "sql", _ROOT / "sources" / "sql"]


def statements() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has a statement."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        if folder.is_dir():
            for f in sorted(folder.glob("*.sql")):
                out[f.stem] = f.read_text()
    return out
