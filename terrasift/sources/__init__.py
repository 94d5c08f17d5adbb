"""Readers of tile listings, point tiles and run-record files."""
