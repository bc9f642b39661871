"""Operational reports: volume, latency, consumer lag and stream health."""
