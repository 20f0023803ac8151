"""Incremental jobs over the extracts read as streams: activity counts and current deal stages."""
