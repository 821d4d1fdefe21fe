"""Text column expressions: whitespace tokenizing and the name-tab-count report line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
# Vertical tab, no-break space and ideographic space are part of tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A count report line: optional name, one separator (space, tab or form feed),
# an optionally signed decimal integer, then optional trailing spaces, tabs or
# form feeds.  The name is greedy, so a second separator stays in the name.
COUNT_LINE_PATTERN = r"(?s)^(?:(.*)[ \t\f])?([+-]?[0-9]+)[ \t\f]*\z"


def tokens(text: Column) -> Column:
    """Array of the whitespace-separated tokens of ``text``; never holds an empty token."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def parsed_count_line(line: Column) -> Column:
    """Struct ``(fits, name, total)`` for one report line.

    ``fits`` is false when the line does not match the grammar or the number
    does not fit in 64 bits; callers turn that into a job failure with
    :func:`require`.
    """
    digits = F.regexp_extract(line, COUNT_LINE_PATTERN, 2)
    total = digits.try_cast("bigint")
    fits = F.coalesce(total.isNotNull() & (digits != ""), F.lit(False))
    name = F.regexp_extract(line, COUNT_LINE_PATTERN, 1)
    return F.struct(fits.alias("fits"), name.alias("name"), total.alias("total"))


def require(condition: Column, message: Column) -> Column:
    """Filter predicate that keeps every row and fails the job on the first row
    where ``condition`` is not true.  Used in ``where`` so the optimizer cannot
    prune it away the way it prunes an unused projected column."""
    return F.when(condition, F.lit(True)).otherwise(F.raise_error(message))


def has_line_break(text: Column) -> Column:
    return F.instr(text, "\n").cast("boolean") | F.instr(text, "\r").cast("boolean")


def report_line(key: Column, value: Column) -> Column:
    """``key<TAB>value`` with no quoting; a null side is written as an empty string."""
    return F.concat(F.coalesce(key, F.lit("")), F.lit("\t"), F.coalesce(value.cast("string"), F.lit("")))

