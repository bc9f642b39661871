"""Structured Streaming jobs, from the raw feed to the Gold marts and the live monitors."""
