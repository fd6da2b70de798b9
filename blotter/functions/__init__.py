"""Column expressions: dates, labels, currency and geodesic distance."""
