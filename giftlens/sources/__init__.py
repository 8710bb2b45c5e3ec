"""Reading inputs with declared schemas, and writing result tables."""

from giftlens.sources.schemas import (
    DONATIONS_SCHEMA,
    DONOR_UPDATES_SCHEMA,
    DONORS_SCHEMA,
    LEDGER_WORKBOOKS_SCHEMA,
    SchemaMismatchError,
)
from giftlens.sources.tables import read_table, table_path
from giftlens.sources.storage import TableStore, work_dir

__all__ = [
    "DONATIONS_SCHEMA",
    "DONOR_UPDATES_SCHEMA",
    "DONORS_SCHEMA",
    "LEDGER_WORKBOOKS_SCHEMA",
    "SchemaMismatchError",
    "TableStore",
    "read_table",
    "table_path",
    "work_dir",
]
