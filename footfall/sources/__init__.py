"""Sources and sinks: schema-checked reads of the app's tables and table writers."""

from footfall.sources.sinks import (
    OUTPUT_DIR_CONF,
    TableTarget,
    default_target,
    output_root,
    replace_partitions,
    replace_table,
)
from footfall.sources.tables import (
    SourceTables,
    conform,
    read_jdbc_query,
    read_jdbc_source,
    read_source,
)

__all__ = [
    "OUTPUT_DIR_CONF",
    "SourceTables",
    "TableTarget",
    "conform",
    "default_target",
    "output_root",
    "read_jdbc_query",
    "read_jdbc_source",
    "read_source",
    "replace_partitions",
    "replace_table",
]
