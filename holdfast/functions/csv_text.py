"""Strict CSV line parsing.

Spark's CSV reader silently repairs lines truncated inside a quoted field and matches columns by
position, so input files are read as text and parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one RFC 4180 field. Possessive quantifiers prevent stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_csv_fields(line: Column) -> Column:
    """Parse a line into an array of unquoted fields, or null if it is not valid CSV."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    is_valid = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(is_valid, F.transform(raw_fields, _unquote_field))


def _unquote_field(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
