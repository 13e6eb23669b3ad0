"""String expressions for raw CSV text and timestamps.

All but :func:`compose_unicode` compose built-in functions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters U+0000 to U+0020: what a field loses at both ends when trimmed.
TRIM_CHARS = "".join(chr(i) for i in range(0x21))

# One CSV field followed by its comma. A field is a run of unquoted
# characters and complete quoted sections; possessive quantifiers keep the
# match linear in the line length.
FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'

# Timestamps in exports: month/day/year, 12-hour clock, AM or PM.
TIMESTAMP_12H = r"^(\d{2})/(\d{2})/(\d{4}) (0[1-9]|1[0-2]):(\d{2}):(\d{2}) ([AP])M$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def quote_count(line: Column | str) -> Column:
    """Number of double quotes in the text."""
    line = _col(line)
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def split_verbatim(line: Column | str) -> Column:
    """Split a line at every comma followed, up to the line end, by an even
    number of double quotes. Quotes stay, nothing is trimmed and empty
    pieces, trailing ones included, are kept.

    With an even number of quotes in the line that is a comma outside quoted
    sections. With an odd number it is a comma with an odd number of quotes
    before it, which is the even rule applied to the line with one quote
    prepended; that quote is then removed from the first piece.
    """
    line = _col(line)
    even = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    shifted = F.regexp_extract_all(F.concat(F.lit('"'), line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    odd = F.transform(shifted, lambda x, i: F.when(i == 0, F.substring(x, 2, 1 << 30)).otherwise(x))
    return F.when(quote_count(line) % 2 == 0, even).otherwise(odd)


def unquote_csv_field(field: Column | str) -> Column:
    """Ordinary CSV reading of one already trimmed field: enclosing quotes
    removed and doubled inner quotes decoded; an empty field becomes NULL."""
    field = _col(field)
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def parse_12h_timestamp(c: Column | str) -> Column:
    """Parse ``MM/DD/YYYY hh:mm:ss AM`` into a timestamp without time zone.

    Text of any other shape and times that don't exist give NULL. No session
    time zone takes part, so an hour skipped by summer time keeps its value.
    """
    text = _col(c)
    month, day, year, hour, minute, second = (
        F.substring(text, at, size).try_cast("int") for at, size in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2)))
    hour = hour % 12 + F.when(F.substring(text, 21, 1) == "P", 12).otherwise(0)
    value = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)"))
    return F.when(F.rlike(text, F.lit(TIMESTAMP_12H)), value)


@F.arrow_udf(StringType())
def _composed(texts: pa.Array) -> pa.Array:
    coded = texts.dictionary_encode()
    forms = pa.array([x if x is None else normalize("NFC", x) for x in coded.dictionary.to_pylist()], pa.string())
    return forms.take(coded.indices)


def compose_unicode(c: Column | str) -> Column:
    """The text in Unicode form NFC, for which Spark has no function of its own; once per distinct text of a batch."""
    return _composed(_col(c))
