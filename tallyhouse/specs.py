"""Reference queries in DuckDB SQL that the tests validate Spark results against.

Each package keeps its specs in ``sql/``. They read an export's tables by name and favour
readability over performance. ``{{mart}}`` includes another spec, and ``{{mart rows=other}}``
includes it with ``other``, a spec or a table in scope, substituted for each include of ``rows``.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(.+?)\}\}")
_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def spec_names() -> set[str]:
    """Return the names of all SQL specs."""
    return set(_FILES)


def spec_sql(name: str, /, **overrides: str) -> str:
    """Return the SQL of the named spec with all includes expanded recursively."""

    def expand_include(match: re.Match) -> str:
        included, *args = match[1].split()
        if override := overrides.get(included):
            return (
                f"({spec_sql(override)})"
                if override in _FILES
                else f"(FROM {override})"
            )
        return f"({spec_sql(included, **overrides, **dict(arg.split('=') for arg in args))})"

    return _INCLUDE.sub(expand_include, _FILES[name].read_text("utf-8"))
