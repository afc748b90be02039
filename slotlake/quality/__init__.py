"""Data quality checks: source profiling, table assertions and acceptance tests."""
