"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside the operator code computes the result of the
job of the same name from the landed tables, registered as views under their
table names.  The tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _whole(path: Path, files: dict[str, Path]) -> str:
    """The SQL of a file, with the results it uses put in front as common table expressions."""
    text = path.read_text()
    used = [name for line in text.splitlines() if line.startswith("-- uses: ") for name in line[9:].split()]
    parts = ",\n".join(f"{name} AS (\n{_whole(files[name], files)})" for name in used)
    return f"WITH {parts}\n{text}" if used else text


def reference_sql() -> dict[str, str]:
    """Job name → SQL text, for every ``.sql`` file in the package that states a whole job.

    Files in a folder ``steps`` only state results that others use, named in their ``-- uses:`` line.
    """
    files = {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}
    return {name: _whole(p, files) for name, p in files.items() if p.parent.name != "steps"}
