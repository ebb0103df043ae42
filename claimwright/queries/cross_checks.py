"""Load the DuckDB reference SQL used to cross-check the queries."""

import re
from pathlib import Path


def load_cross_check_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{other}}`` placeholder to ``other.sql`` as a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_cross_check_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
