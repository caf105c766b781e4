"""Readers: Parquet tables, text folders, inline rows, JDBC and catalog tables."""

from quarry.sources.files import read_text_lines, read_parquet_view, inline_lines

__all__ = ["read_parquet_view", "inline_lines",
           ]
