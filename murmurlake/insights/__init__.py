"""Analytics on authors, technology mentions and sentiment."""
