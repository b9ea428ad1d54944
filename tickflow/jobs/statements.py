"""Load SQL queries (DuckDB dialect) that run against views named after the input datasets.

A query can reference the subqueries in ``sql/shared`` by file name.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_statement(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load ``<sql_dir>/<name>.sql`` as a self-contained query, adding the shared subqueries it needs as CTEs."""
    shared_queries = {
        path.stem: path.read_text()
        for path in sorted((SQL_DIR / "shared").glob("*.sql"))
    }
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for table_name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table_name in shared_queries and table_name not in dependencies:
                collect_dependencies(shared_queries[table_name])
                dependencies[table_name] = shared_queries[table_name]

    query = (sql_dir / f"{name}.sql").read_text()
    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
