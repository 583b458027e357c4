"""End-to-end jobs that ingest source files into the lake, publish the raw layer, and build validated marts."""
