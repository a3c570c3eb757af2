"""Sources and sinks: raw tables, the current sales load, sheet ingest, landing CSV
and workbook files."""
