"""A second, plain statement of each exact query, as DuckDB SQL over the input tables.

The files lie in the `sql` folder of the package whose query they restate, and the tests compare the
two. They are written for clarity, not for scale. A line `-- uses: a, b` makes the results of the files
`a.sql` and `b.sql` available under those names.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def crosscheck_files() -> dict[str, Path]:
    """All SQL files by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def crosscheck_sql(name: str) -> str:
    """One statement that holds the named file and everything that it uses."""
    files, steps = crosscheck_files(), {}

    def add(step: str) -> None:
        text = files[step].read_text(encoding="utf-8")
        for uses in _USES_PATTERN.findall(text):
            for used in uses.split(", "):
                add(used)
        steps.setdefault(step, f"{step} AS (\n{text})")

    add(name)
    return "WITH " + ",\n".join(steps.values()) + f"\nSELECT * FROM {name}"
