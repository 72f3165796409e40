"""Everything that touches storage: declared schemas, scans and sinks."""
