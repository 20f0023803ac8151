"""Sources and sinks."""

from salescope.sources.files import csv_scan, csv_sink, path_exists, publish_partition, write_sorted_report
from salescope.sources.schemas import CRM_SCHEMAS
from salescope.sources.tables import Tables, read_table, table_path

__all__ = ["CRM_SCHEMAS", "Tables", "csv_scan", "csv_sink", "path_exists", "publish_partition", "read_table",
           "table_path", "write_sorted_report"]
