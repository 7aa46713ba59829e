"""Silver layer: sales cleaning, type casting, trade group enrichment and table maintenance."""
