"""Reading the exported tables and publishing job outputs."""

from chandlery.sources.tables import ERP_TABLES, read_table
from chandlery.sources.publish import publish_tables, read_published, write_output

__all__ = ["ERP_TABLES", "read_table", "publish_tables", "read_published", "write_output"]
