"""Jobs that chain operators and stored tables: full runs, deliveries, rebuilds and training."""
