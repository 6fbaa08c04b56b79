"""Reference SQL definitions of the queries, in the DuckDB dialect.

They are stored in each subpackage's `sql` directory and written for clarity rather than scale.
The tests validate the Spark results against them.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load `name`.sql as a query over the raw tables, with its dependencies inlined as CTEs."""
    statements, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        statements[current] = _SQL_FILES[current].read_text(encoding="utf-8")
        tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[current])
        dependencies[current] = [table for table in tables if table in _SQL_FILES]
        pending += [table for table in dependencies[current] if table not in statements]

    *cte_names, _ = TopologicalSorter(dependencies).static_order()
    if not cte_names:
        return statements[name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
