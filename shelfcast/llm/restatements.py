"""DuckDB SQL reference implementations for independently validating the exact corpus reports."""

from importlib.resources import files


def build_report_sql(report_name: str) -> str:
    """Load a report's SQL query, which requires a table named `documents` or `embeddings`."""
    return (files("shelfcast.llm") / "sql" / f"{report_name}.sql").read_text(
        encoding="utf-8"
    )
