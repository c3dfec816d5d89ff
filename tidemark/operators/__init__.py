"""DataFrame operators: relational steps, per-key ordered scans and Type-2 history."""
