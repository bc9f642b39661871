"""Fake implementations of packages that aren't installed for the tests."""
