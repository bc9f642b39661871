"""Jobs that learn lexicons and lightweight models from stored posts."""
