"""Text column expressions: line splitting, tokenizing and delimited fields.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks a splitting comma while a line is cut up. The text's own marks get a
# letter of their own first, so any text comes back unchanged.
_MARK, _OWN, _SPLIT = "\u0001", "\u0001a", "\u0001b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text) -> Column:
    """Array of the lines of ``text`` split at every ``\\n``; empty lines are kept."""
    return F.split(_col(text), "\n", -1)


def tokens(text) -> Column:
    """Words of ``text`` split at every space (U+0020), legacy splitter rules.

    Trailing empty tokens are dropped and leading or inner ones kept
    (``'a  b  '`` gives ``a, '', b``); text without spaces is one token even
    when empty; a non-empty all-space text and null give no tokens. Tabs and
    line breaks do not split, and nothing is case-folded.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (F.when(t.isNull(), F.array().cast("array<string>"))
            .when((t != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def csv_split(line) -> Column:
    """Raw comma fields of ``line``; commas inside double quotes do not split.

    A comma splits when an even number of quotes follows it. Cut at its quotes
    and counted from the end, every other piece of a line is therefore outside
    quotes; only there commas turn into marks. The work is linear in the line.
    Lines without a quote take the plain split.
    """
    c = _col(line)
    pieces = F.reverse(F.split(F.replace(c, F.lit(_MARK), F.lit(_OWN)), '"', -1))
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_SPLIT))).otherwise(p))
    fields = F.split(F.array_join(F.reverse(marked), '"'), _SPLIT, -1)
    quoted = F.transform(fields, lambda x: F.replace(x, F.lit(_OWN), F.lit(_MARK)))
    return F.when(F.instr(c, '"') > 0, quoted).otherwise(F.split(c, ",", -1))


def quote_count(line) -> Column:
    c = _col(line)
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def has_unclosed_quote(line) -> Column:
    """True when the line holds an odd number of double quotes."""
    return (quote_count(line) % 2) == 1


def unquote(raw) -> Column:
    """Field text with its enclosing double quotes removed (``""`` inside becomes ``"``)."""
    c = _col(raw)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    body = F.replace(F.substr(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, body).otherwise(c)


def field(fields, index: int, empty_as_null: bool = True) -> Column:
    """Field ``index`` (0-based) of a :func:`csv_split` array, unquoted.

    A missing field is null; an empty one too unless ``empty_as_null`` is off.
    """
    v = unquote(F.get(_col(fields), index))
    if empty_as_null:
        v = F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)
    return v


def first_field_is(fields, word: str) -> Column:
    """True when the first field equals ``word`` ignoring case (no trimming)."""
    return F.coalesce(F.upper(unquote(F.get(_col(fields), 0))) == F.lit(word.upper()), F.lit(False))


RECORD_TIME = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"


def record_time(column: str) -> Column:
    """A time written exactly as ``MM/dd/yyyy hh:mm:ss AM`` (or ``PM``), read as UTC; null for other text."""
    text = F.col(column)

    def part(start: int, length: int) -> Column:
        return text.substr(start, length).try_cast("int")

    hour = part(12, 2) % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    return F.when(text.rlike(RECORD_TIME), F.try_make_timestamp(
        part(7, 4), part(1, 2), part(4, 2), hour, part(15, 2), part(18, 2), F.lit("UTC")))
