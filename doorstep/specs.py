"""SQL specifications of the queries.

Each package has a ``sql`` folder of plain DuckDB statements that define what its queries return.
They are written for clarity, not for scale, and the tests validate the Spark jobs against them. A
statement includes another by naming it in double braces, like ``{{loadable_orders}}``.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def spec_files() -> dict[str, Path]:
    """Return the path of every SQL spec, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` with that statement as a subquery."""
    return _INCLUDE.sub(lambda include: f"(\n{sql_spec(include[1])})", statement)


def sql_spec(name: str) -> str:
    """Return the spec ``name`` with includes expanded. It queries views named after the input tables."""
    return expand_includes(spec_files()[name].read_text(encoding="utf-8"))
