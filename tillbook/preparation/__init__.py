"""Transform raw files and incoming reports into enriched tables for forecasting."""
