"""Reference SQL implementations of the queries, in DuckDB's dialect.

They live in the `sql` folders next to the Spark code, are not designed to scale, and provide the
expected results for tests. `${name}` expands to another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load the named statement, which expects views named after a data folder's tables."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
