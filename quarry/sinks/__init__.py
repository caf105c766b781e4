"""Writers.  Every writer replaces earlier output at its target (a rerun never fails)."""

from quarry.sinks.files import (write_parquet, write_text_lines, write_json_lines,
                                write_by_key, save_catalog_table)
from quarry.sinks.partitions import write_each_partition

__all__ = ["write_parquet", "write_text_lines", "write_json_lines", "write_by_key",
           "save_catalog_table", "write_each_partition"]
