"""Column expressions for trimming, matching and splitting strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from tillbook.functions import ColumnOrName, column, null_as_false

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A quoted or unquoted CSV field and its comma. Possessive to avoid backtracking on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "\x7f")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = column(text)
    # Trimming by a character set is slow, and nearly all values are already trimmed.
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def null_as_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return null_as_false(
        _starts_with_visible_ascii(column(text)) | (btrim(text, lit(WHITE_SPACE)) != "")
    )


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regular expression matches the entire text."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def split_on_commas(text: ColumnOrName) -> Column:
    """Split on commas, trim each part and drop empty parts."""
    parts = transform(split(text, ","), strip)
    return array_remove(parts, "")


def after_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the last separator, or the whole text if there is none."""
    return substring_index(text, separator, -1)


def before_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the last separator, or an empty string if there is none."""
    return left(
        text, length(text) - length(after_last(text, separator)) - len(separator)
    )


def count_char(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV line into an array of unquoted, untrimmed fields.

    Unlike ``from_csv``, this distinguishes empty fields from missing ones and keeps extra fields,
    so rows with too few or too many fields can be detected.
    """
    line = column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Return whether the last field of a CSV line has an unclosed quote."""
    open_quote_pattern = '"(?:[^"]++|"")*+'
    unclosed_line_pattern = (
        f'(?:(?:{open_quote_pattern}"|(?!"))[^,]*+,)*+{open_quote_pattern}'
    )
    return column(line).contains('"') & is_full_match(line, unclosed_line_pattern)
