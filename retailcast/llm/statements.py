"""Reference DuckDB SQL over ``documents`` and ``pages`` for a subset of the queries."""

from importlib import resources

_SQL_DIR = resources.files("retailcast.llm") / "sql"

DOCUMENT_QUALITY_SQL = (_SQL_DIR / "document_quality.sql").read_text()
DEDUPLICATED_LINES_SQL = (_SQL_DIR / "deduplicated_lines.sql").read_text()
ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text()
