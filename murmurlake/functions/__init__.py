"""Column expressions: text matching, tokens, dates and common measures."""
