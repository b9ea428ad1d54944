"""Models fitted to daily bars. Every pass over the data runs in Spark; only aggregates reach the driver."""
