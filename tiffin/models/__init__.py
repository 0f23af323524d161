"""Statistical models for planning and validating payouts."""
