"""Reading the input tables and writing results."""

from category_affinity.sources.schemas import SCHEMAS
from category_affinity.sources.tables import read_table, register_parquet_table, table_path
from category_affinity.sources.workspace import work_dir

__all__ = [
    "SCHEMAS",
    "read_table",
    "register_parquet_table",
    "table_path",
    "work_dir",
]
