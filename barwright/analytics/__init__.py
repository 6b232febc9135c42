"""Reports on bars and sessions: bands, regimes, market summaries and correlations."""
