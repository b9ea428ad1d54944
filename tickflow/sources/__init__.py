"""Data sources and sinks: the quote service, the landing zone, raw feeds and stored tables."""
