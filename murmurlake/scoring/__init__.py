"""Interchangeable scorers that assign each post a sentiment label and a confidence score."""
