"""Models fitted to bars and sessions: forecasts, states, clusters and factors."""
