"""Sources: landed Parquet tables and raw export spreadsheets."""

from orderlens.sources.tables import (
    export_files,
    header_aliases,
    order_export,
    order_history,
    read_table,
    table_path,
    workbooks,
)

__all__ = ["export_files", "header_aliases", "order_export", "order_history", "read_table", "table_path", "workbooks"]
