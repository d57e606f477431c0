"""Reference SQL statements that define each plan's expected result."""

from __future__ import annotations

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def with_definitions(query: str) -> str:
    """Build a DuckDB statement that runs ``query`` with the shared definitions in scope."""
    definitions = (_PLANS_DIR / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{query})"


def load_statements(root: Path = _PLANS_DIR) -> dict[str, str]:
    """Load the SQL statements from the packages under ``root``, keyed by plan name."""
    files = sorted(root.glob("*/*.sql"))
    return {
        file.stem: with_definitions(file.read_text(encoding="utf-8")) for file in files
    }
