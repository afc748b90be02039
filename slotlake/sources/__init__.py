"""Raw telemetry schemas and feeds, with load, export and compaction jobs."""
