"""Sources and sinks: declared-schema readers, partitioned writers, shared work folder."""

from caresight.sources.readers import read_records, read_table, table_path
from caresight.sources.schemas import SCHEMAS
from caresight.sources.sinks import checkpointed, run_dir, work_root, write_predictions, write_table

__all__ = [
    "SCHEMAS",
    "checkpointed",
    "read_records",
    "read_table",
    "run_dir",
    "table_path",
    "work_root",
    "write_predictions",
    "write_table",
]
