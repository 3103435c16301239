"""Reference SQL kept beside the operators, for testing them against DuckDB.

Each ``<name>.sql`` file next to an operator module states in plain SQL what
the job of the same name returns, over views named after the raw tables. A file
may also read the result of another job by its name.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _with_inputs(name: str, files: dict[str, str]) -> str:
    """The query ``name``, preceded by all jobs whose results it reads."""
    inputs: dict[str, None] = {}

    def add(job: str) -> None:
        for read in re.findall(r"\b(?:from|join)\s+(\w+)", files[job]):
            if read in files and read not in inputs:
                add(read)
                inputs[read] = None

    add(name)
    if not inputs:
        return files[name]
    parts = ",\n".join(f"{job} as (\n{files[job]}\n)" for job in inputs)
    own = re.sub(r"\A(?:--.*\n)*", "", files[name])
    return f"with {parts}" + (f",\n{own[5:]}" if own.startswith("with ") else f"\n{own}")


def reference_sql() -> dict[str, str]:
    """All reference SQL texts by job name, each complete in itself."""
    files = {path.stem: path.read_text().rstrip() for path in sorted(_ROOT.rglob("*.sql"))}
    return {name: _with_inputs(name, files) for name in files}
