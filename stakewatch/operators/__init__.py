"""Window, join, sampling and graph operators that are robust to key skew."""
