"""Column expressions for splitting CSV text.

``from_csv`` maps fields by position to a fixed schema and cannot count the fields in a line. Files
with varying headers need a per-file mapping and a field count, so lines are split into arrays here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Matches a comma and the following field. A doubled quote matches as two adjacent quoted segments.
FIELD_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'


def non_empty_lines(content: Column) -> Column:
    """Split file content on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Empty fields become null."""
    return transform(
        regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN), 1), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
