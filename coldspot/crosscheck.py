"""Independent reference queries in DuckDB SQL, used to validate the results of the Spark jobs.

Each query is named after its job and stored in an adjacent ``sql`` directory. ``${name}`` inlines another query,
and files in a ``parts`` directory are include-only fragments. All queries assume the default job options.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def load_sql_statements() -> dict[str, str]:
    """Return the reference queries with includes expanded, keyed by job name."""
    files = {file.stem: file for file in sorted(Path(__file__).parent.rglob("*.sql"))}

    def expand_includes(name: str) -> str:
        sql = files[name].read_text(encoding="utf-8")
        return _INCLUDE.sub(lambda match: f"(\n{expand_includes(match.group(1))})", sql)

    return {
        name: expand_includes(name)
        for name, file in files.items()
        if file.parent.name != "parts"
    }
