"""Reading landed quotes and stored layer tables, and staged table writes."""

from closecast.sources.quotes import scan_quotes
from closecast.sources.store import TableStore, work_root
from closecast.sources.tables import SCHEMAS, empty_frame, read_table

__all__ = ["SCHEMAS", "TableStore", "empty_frame", "read_table", "scan_quotes", "work_root"]
