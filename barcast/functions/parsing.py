"""Strict parsers for dates, numbers and CSV lines in raw feed text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.memo import memoized
from barcast.functions.numeric import ColumnOrName, as_column, finite

_DATE_PATTERN = r"(?s)\A(?: *(?!0000)(\d{4})([-/]?)(\d\d)\2(\d\d)(?:[ T].*)?|.*)\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


@memoized
def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd``, ``yyyy-MM-dd`` or ``yyyy/MM/dd`` date, returning null if invalid.

    Surrounding spaces and any time component are ignored, and no time zone is applied. Any other
    format is rewritten to ``--`` so that Spark's lenient cast cannot accept it. Eight-digit
    strings, by far the most common format, take a fast path that skips the regex.
    """
    text = as_column(text).cast("string")
    is_compact = (F.octet_length(text) == 8) & (text.try_cast("int") >= 10_000_000)
    compact_iso = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    regex_iso = F.regexp_replace(text, _DATE_PATTERN, "$1-$3-$4")
    return F.when(is_compact, compact_iso).otherwise(regex_iso).try_cast("date")


def date_key(date_col: ColumnOrName) -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    return F.replace(as_column(date_col).cast("string"), F.lit("-"))


@memoized
def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, returning null if invalid.

    The sign, decimal point, exponent and surrounding spaces are optional.
    """
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def percent_decode(uri: ColumnOrName) -> Column:
    """Decode a percent-encoded path. Spark's file metadata reports paths as URIs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def extract_first_field(text: ColumnOrName, column_name: str) -> Column:
    """Extract the raw first field of the first data row.

    Returns an empty string unless the first header field is ``column_name``. Unlike other fields,
    this one may span multiple lines.
    """
    return F.regexp_extract(
        text, rf'\A{column_name},[^\n]*\n("{_QUOTED_TEXT_PATTERN}"|[^,\n]*),', 1
    )


def csv_lines(text: ColumnOrName) -> Column:
    """Split file contents into non-empty lines, stripping any byte order mark."""
    return F.array_remove(
        F.split(F.regexp_replace(text, "\\A\ufeff", ""), r"\r?\n"), ""
    )


@memoized
def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, unquoting but not trimming them.

    Quotes that do not enclose a whole field are treated as literal characters.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f'("{_QUOTED_TEXT_PATTERN}"|[^,]*+),')
    )
    return F.when(line.contains('"'), F.transform(fields, unquoted)).otherwise(
        F.split(line, ",")
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a quoted CSV field, leaving other fields unchanged."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.rlike(rf'\A"{_QUOTED_TEXT_PATTERN}"\z'), unescaped).otherwise(
        field
    )
