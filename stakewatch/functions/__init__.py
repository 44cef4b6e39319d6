"""Column expressions for timestamps, ratios, sums and digests."""
