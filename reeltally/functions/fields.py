"""Column expressions for splitting, casting and formatting delimited text.

Spark's CSV reader silently repairs bad quoting and pads or trims numbers. The jobs must report
invalid lines, so they use these expressions instead, which return null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single-line RFC 4180 records. Possessive quantifiers keep matching linear and avoid stack
# overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted numeric formats.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_SCIENTIFIC_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def split_plain(line: Column, separator: str = ",", limit: int = -1) -> Column:
    """Split a line on `separator` into at most `limit` fields, ignoring quoting."""
    return F.split(line, separator, limit)


def split_record(line: Column) -> Column:
    """Split a CSV record into unquoted, untrimmed fields; null if the quoting is malformed."""
    # A line never contains a newline, so one can safely serve as a temporary field delimiter.
    newline_delimited = F.regexp_replace(line, rf"\G({_FIELD_PATTERN}),", "$1\n")
    unquoted = F.split(
        F.regexp_replace(newline_delimited, r'(?md)^"|"$|"(")', "$1"), "\n"
    )
    return F.when(~line.contains('"'), split_plain(line)).when(
        line.rlike(_RECORD_PATTERN), unquoted
    )


def strip_outer_quotes(text: Column) -> Column:
    """Strip at most one double quote from each end of the text."""
    return F.regexp_replace(text, r'\A"|"\z', "")


def as_text(text: Column) -> Column:
    """Convert empty strings to null and leave other values unchanged."""
    return F.when(text != "", text)


def as_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_score(text: Column) -> Column:
    """Parse a plain decimal whose integer part fits in 64 bits; null otherwise, including `NaN`."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & integer_part.isNotNull(), text.try_cast("double")
    )


def as_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation; null otherwise."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_SCIENTIFIC_PATTERN) & (F.abs(number) < float("inf")), number
    )


def format_tsv_line(*values: Column) -> Column:
    """Format values as a TSV line at full precision. Fails if any contains a tab or line break."""
    line = F.concat_ws(
        "\t", *[F.coalesce(value.cast("string"), F.lit("")) for value in values]
    )
    is_valid = line.rlike(r"\A" + r"\t".join([r"[^\t\r\n]*+"] * len(values)) + r"\z")
    error_message = F.concat(
        F.lit("A report field holds a tab or a line break: "), line
    )
    return F.when(is_valid, line).otherwise(F.raise_error(error_message))
