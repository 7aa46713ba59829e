"""Gold layer: sales star schemas, snapshot publishing and key quality checks."""
