"""Column expressions for time arithmetic, numeric values and quantiles of sorted arrays."""
