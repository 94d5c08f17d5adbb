"""DataFrame operators over points, models and run records."""
