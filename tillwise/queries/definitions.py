"""Reference SQL definitions, in the DuckDB dialect, that the queries are tested against.

Each is stored in ``sql/<name>.sql`` and reads the data directory's tables by name. A directive such
as ``-- uses: a, b as c`` includes the definitions ``a`` and ``b`` as CTEs named ``a`` and ``c``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load all definitions, keyed by name, and expand each into a self-contained SELECT."""
    paths = (
        path
        for sql_dir in (_SQL_DIR, *extra_dirs)
        for path in sorted(sql_dir.glob("*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def expand_query(name: str) -> str:
        dependencies = [
            entry.split()
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for entry in line.split(",")
        ]
        ctes = ", ".join(
            f"{tokens[-1]} AS (\n{expand_query(tokens[0])})" for tokens in dependencies
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})\n"
            if dependencies
            else sql_by_name[name]
        )

    return {name: expand_query(name) for name in sql_by_name}
