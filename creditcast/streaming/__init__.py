"""Structured Streaming jobs: keyed monthly tables kept up to date as events
arrive, and a cleaning stream that quarantines unusable rows."""
