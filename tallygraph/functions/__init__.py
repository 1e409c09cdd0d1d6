"""Column expressions: tokenizers, case folding, pattern removal, list formatting."""

from tallygraph.functions.text import (
    DELIMITER_SEPARATORS,
    WHITESPACE_SEPARATORS,
    delimiter_words,
    fold_case,
    format_list,
    space_fields,
    split_fields,
    strip_patterns,
    text_lines,
    utc_day,
    whitespace_words,
)

__all__ = [
    "DELIMITER_SEPARATORS",
    "WHITESPACE_SEPARATORS",
    "delimiter_words",
    "fold_case",
    "format_list",
    "space_fields",
    "split_fields",
    "strip_patterns",
    "text_lines",
    "utc_day",
    "whitespace_words",
]
