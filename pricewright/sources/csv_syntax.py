"""Column expressions for parsing the input CSV dialect.

Fields are comma-separated and lines end in LF or CRLF. A field that starts with a quote may
contain commas, line breaks and doubled quotes. Backslashes are not escape characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName

# Missing-value markers exported by spreadsheets, databases and C runtimes.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
# Match plain text, a quoted section at the start of a field, a stray quote or a CR without an LF.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_NUMBER_PATTERN = r"\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))\z"


def split_records(file_text: ColumnOrName) -> Column:
    """Split a file into records, header first, dropping empty lines and any byte-order mark."""
    text = F.ltrim(F.coalesce(file_text, F.lit("")), F.lit("\N{BYTE ORDER MARK}"))
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def unquote(field_sql: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes inside them."""
    inner = f"substr({field_sql}, 2, length({field_sql}) - 2)"
    is_quoted = f"""startswith({field_sql}, '"') AND endswith({field_sql}, '"')"""
    return f"""if({is_quoted}, replace({inner}, '""', '"'), {field_sql})"""


def null_if_missing(text_sql: str) -> str:
    """Return SQL that replaces missing-value markers with null. Other values are not trimmed."""
    return f"if({text_sql} IN {MISSING_MARKERS}, NULL, {text_sql})"


def is_number(text_sql: str) -> str:
    """Return SQL that checks whether a string is a decimal number or infinity."""
    return f"{text_sql} RLIKE r'{_NUMBER_PATTERN}'"
