"""Create the store and ingest delivered files into it."""
