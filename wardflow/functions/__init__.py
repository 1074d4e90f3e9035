"""Column-level building blocks: tick arithmetic, local time, payload JSON."""
