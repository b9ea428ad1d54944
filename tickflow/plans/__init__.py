"""Multi-step jobs that read and write data lake tables."""
