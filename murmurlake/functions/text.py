"""Text expressions. Keyword matchers expect lowercase input to avoid repeated lowercasing."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inline up to this many keywords in generated code. More would exceed JIT limits, so use a loop.
MAX_INLINED_KEYWORDS = 64

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only spaces. Tabs and line breaks count as content."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def hashtags(text: Column | str) -> Column:
    """Extract lowercase hashtags (letters, digits and underscores) without the leading '#'."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"#([\p{L}\p{Nd}_]+)"), 1)


def string_array(values: Iterable[str]) -> Column:
    """Build a constant array as a single literal in the query plan, regardless of its size."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def string_map(entries: Mapping[str, str]) -> Column:
    """Build a constant map as a single literal in the query plan."""
    return F.from_json(F.lit(json.dumps(dict(entries))), "map<string, string>")


def sql_string(value: str) -> str:
    """Quote a string as a SQL literal. '$' is escaped because Spark expands ${...} in SQL text."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def find_all_keywords(text_col: str, keywords: Sequence[str]) -> Column:
    """Return the keywords that are substrings of lowercase `text_col`, keeping order and case."""
    if not _can_inline(keywords):
        search_terms = string_array(keyword.lower() for keyword in keywords)
        return F.filter(
            string_array(keywords), lambda _, i: F.contains(text_col, search_terms[i])
        )
    match_exprs = (
        f"if({_contains(text_col, keyword)}, array({sql_string(keyword)}), array())"
        for keyword in keywords
    )
    return F.expr(f"concat({', '.join(match_exprs)})")


def find_first_keyword(text_col: str, keywords: Sequence[str]) -> Column:
    """Return the first of `keywords` that is a substring of lowercase `text_col`, or null."""
    if not _can_inline(keywords):
        return F.get(find_all_keywords(text_col, keywords), 0)
    branches = (
        f"WHEN {_contains(text_col, keyword)} THEN {sql_string(keyword)}"
        for keyword in keywords
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def whole_words(text_col: str, matches_col: str, keywords: Sequence[str]) -> Column:
    """Filter `matches_col` to keywords that occur with no adjacent letter or decimal digit."""
    patterns = {keyword: _whole_word_pattern(keyword) for keyword in keywords}
    if not _can_inline(keywords):
        return F.filter(
            matches_col, lambda match: F.rlike(text_col, string_map(patterns)[match])
        )
    # A literal regex is compiled once, while one looked up in a map is recompiled for every match.
    branches = (
        f"WHEN {sql_string(keyword)} THEN `{text_col}` RLIKE {sql_string(pattern)}"
        for keyword, pattern in patterns.items()
    )
    return F.expr(
        f"filter(`{matches_col}`, _keyword -> CASE _keyword {' '.join(branches)} END)"
    )


def _can_inline(keywords: Sequence[str]) -> bool:
    return 0 < len(keywords) <= MAX_INLINED_KEYWORDS


def _contains(text_col: str, keyword: str) -> str:
    return f"contains(`{text_col}`, {sql_string(keyword.lower())})"


def _whole_word_pattern(keyword: str) -> str:
    """Build a regex that matches the keyword as a whole word.

    The literal comes first because Java searches for literal prefixes efficiently. The lookbehind
    allows for letters that span two UTF-16 code units.
    """
    literal = re.escape(keyword.lower())
    return f"{literal}(?<!{_WORD_CHARACTER}{{1,2}}{literal})(?!{_WORD_CHARACTER})"
