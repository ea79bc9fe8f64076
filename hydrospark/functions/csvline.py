"""Column expressions that split and check one CSV text line (RFC 4180).

A field is either quoted, with doubled quotes standing for one quote and the
closing quote followed by a comma or the end of the line, or unquoted and free
of commas and quotes. A line whose fields do not join back to the line itself
is malformed (an unbalanced or stray quote, for instance).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header line a delivery file must start with.
EXPECTED_HEADER = "date,zone_id,zone_name,zone_size,mnf_ls,pressure_m,acoustic_alert"

# Possessive repeats keep long quoted fields from using up the stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,"]*)'
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(line, "^\\ufeff", "")


def raw_fields(line: Column) -> Column:
    """The fields of a line as written, quotes included.

    With a comma put first, each field is one comma and what follows it.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """The value of one field: quotes removed, doubled quotes halved, and an
    empty value as null."""
    inner = F.when(
        field.startswith('"'),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)
    return F.when(inner != "", inner)


def well_formed(line: Column, fields: Column) -> Column:
    """True when the fields join back to exactly the line."""
    return F.array_join(fields, ",") == line


def is_number(text: Column) -> Column:
    """Plain or exponent notation with a dot as decimal mark, no spaces."""
    return text.rlike(_NUMBER)


def is_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd``, zero padded and a real calendar date."""
    return text.rlike(_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
