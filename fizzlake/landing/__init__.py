"""Landing zone: source files, file arrival events and ingestion into bronze."""
