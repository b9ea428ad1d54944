"""Column expressions that split CSV text into lines and fields.

Spark's CSV reader applies one header to all files, but history downloads vary in column order
and count. These expressions allow each file to be parsed using its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def csv_lines(content: Column) -> Column:
    """Split ``content`` on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def csv_fields(line: Column) -> Column:
    """Split ``line`` into fields, removing enclosing quotes and preserving whitespace.

    Doubled quotes are unescaped only inside quoted fields.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    fields = regexp_extract_all(
        concat(lit(","), line), lit(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"), 1
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
