"""Schema-driven filtering, sorting and pagination for any table."""
