"""Structured Streaming jobs: tile deliveries and run records processed as they arrive."""
