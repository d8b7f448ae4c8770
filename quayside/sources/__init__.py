"""Sources and sinks: Parquet tables, CSV feed files and the warehouse store."""

from quayside.sources.feed_files import read_feed_files
from quayside.sources.tables import read_table, table_path
from quayside.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_feed_files", "read_table", "table_path"]
