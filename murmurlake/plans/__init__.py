"""Batch jobs: Gold marts, dashboard panels, backfills and table maintenance."""
