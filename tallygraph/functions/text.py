"""Column expressions for splitting text into lines, words and fields.

Every function here takes and returns a ``Column`` and is built from Spark's
own expressions, so it runs inside whole-stage code generation with no Python
in the data path.

Three tokenizers exist because the counting jobs disagree on what a word is:

* ``whitespace_words``: maximal runs of characters other than space, tab,
  LF, CR and form feed.  Everything else (vertical tab, NBSP, punctuation,
  quotes) stays inside a word.
* ``space_fields``: the line split at every single space.  Leading and inner
  empty fields are kept, trailing empty fields are dropped, so an empty line
  is one empty field and a line of only spaces has none.
* ``delimiter_words``: maximal runs of characters other than space, comma,
  period, double quote, colon, tab and LF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a whitespace word: space, tab, LF, CR, form feed.
WHITESPACE_SEPARATORS = r"[ \t\n\r\f]+"
# Characters that end a ranking token: space, comma, period, double quote,
# colon, tab, LF.
DELIMITER_SEPARATORS = r'[ ,.":\t\n]+'
# A line ends at LF, CR or CRLF.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _runs(c: Column | str, separators: str) -> Column:
    """Non-empty runs between separator runs.

    ``split`` keeps a leading and a trailing empty string when the text starts
    or ends with a separator; the filter drops them.
    """
    return F.filter(F.split(_col(c), separators), lambda w: w != F.lit(""))


def whitespace_words(c: Column | str) -> Column:
    """Words separated by space, tab, LF, CR or form feed; NULL stays NULL."""
    return _runs(c, WHITESPACE_SEPARATORS)


def delimiter_words(c: Column | str) -> Column:
    """Tokens separated by space, comma, period, double quote, colon, tab or LF."""
    return _runs(c, DELIMITER_SEPARATORS)


def split_fields(c: Column | str, sep: str = " ") -> Column:
    """Split at every ``sep``, keeping leading and inner empty fields.

    Trailing empty fields are dropped, an empty string gives one empty field
    and a non-empty string made only of ``sep`` gives no field.  ``sep`` must
    be a single character.
    """
    if len(sep) != 1:
        raise ValueError("split_fields needs a one-character separator")
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    pattern = r"\Q" + sep + r"\E"
    return (
        F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern))
    )


def space_fields(c: Column | str) -> Column:
    """Fields of a line split at every single space (U+0020)."""
    return split_fields(c, " ")


def fold_case(c: Column | str) -> Column:
    """Unicode full lower-casing (final sigma, dotted capital I), locale-free."""
    return F.lower(_col(c))


def strip_patterns(c: Column | str, patterns: Iterable[str]) -> Column:
    """Delete every match of each Java regular expression, one after another.

    Order matters: a deletion can create a match for a later pattern, so the
    patterns are applied in the order given rather than as one alternation.
    """
    out = _col(c)
    for p in patterns:
        out = F.regexp_replace(out, F.lit(p), F.lit(""))
    return out


def text_lines(c: Column | str) -> Column:
    """Lines of a text: split at LF, CR or CRLF; a final terminator adds no line.

    An empty text has no line and NULL stays NULL.
    """
    parts = F.split(_col(c), LINE_BREAK)
    return F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def format_list(c: Column | str, sep: str) -> Column:
    """Join a list with ``sep`` after every element, the last one included."""
    return F.array_join(F.transform(_col(c), lambda x: F.concat(x, F.lit(sep))), "")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp as 'YYYY-MM-DD', whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")
