"""Sources and sinks: table scans, logger-file folders, workbook decoding."""
