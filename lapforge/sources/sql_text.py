"""Helpers for building DDL statements."""

from lapforge.glossary import COLUMN_DESCRIPTIONS
from lapforge.schemas import ColumnTypes


def quote_identifier(*parts: str | None) -> str:
    """Build a qualified identifier by backtick-quoting the non-empty parts and joining them with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts if part)


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_column_definitions(column_types: ColumnTypes) -> str:
    """Format DDL column definitions with their types and comments."""
    return ", ".join(
        f"`{name}` {data_type} COMMENT {quote_literal(COLUMN_DESCRIPTIONS.get(name, ''))}"
        for name, data_type in column_types.items()
    )
