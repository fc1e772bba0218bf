"""Split one CSV line into its fields with Spark SQL regular expressions.

The rules are those of a headerless export: fields are separated by commas; a
field that starts with a double quote runs to its closing quote and may hold
commas, with ``""`` standing for one quote; text after a closing quote belongs
to the same field; a quote inside an unquoted field is literal; nothing is
trimmed and an empty field is the empty string (never null).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One field after its leading comma: a quoted run (doubled quotes allowed, the
# closing quote optional at the end of the line) plus any tail, or a plain run.
# Possessive, so that a field with many quotes can't exhaust the stack.
FIELD_PATTERN = ',("[^"]*+(?:""[^"]*+)*+"?[^,]*|[^,]*)'
# A field that starts with a quote: its quoted body and its tail.
QUOTED_PATTERN = '(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def split_csv_line(line: str | Column) -> Column:
    """Array of the line's fields (a null line gives null, an empty one ``[""]``)."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def _unquote(field: Column) -> Column:
    body = F.regexp_extract(field, QUOTED_PATTERN, 1)
    tail = F.regexp_extract(field, QUOTED_PATTERN, 2)
    return F.when(field.startswith('"'),
                  F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(field)


def field_at(fields: str | Column, position: int) -> Column:
    """The field at 0-based ``position`` (null when the line is shorter)."""
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.get(c, position)
