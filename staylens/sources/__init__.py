"""Sources and sinks: Parquet tables, CSV folders and raw extract files."""
from staylens.sources.tables import read_table, work_dir

__all__ = [ "read_table", "work_dir"]
