"""Column expressions for chain time, sentry identity and aggregates that ignore nulls."""
