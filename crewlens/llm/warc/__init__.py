"""Web archives (WARC, ISO 28500): read and write records, and derive metadata and plain text from responses."""
