"""Strict JSON decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, get, lit, transform, when

from tillbook.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: ColumnOrName, schema: str = "") -> Column:
    """Parse ``text`` with ``schema``; return null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the text in
    an array, followed by a sentinel element, forces it to parse the entire input.
    """
    fields = ", ".join(filter(None, [schema, "end_of_text boolean"]))
    wrapped_json = concat(lit("["), text, lit(',{"end_of_text":true}]'))
    expected_flags = array(lit(None), lit(True))
    return transform(
        array(
            from_json(wrapped_json, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)
        ),
        lambda entries: when(entries["end_of_text"] == expected_flags, get(entries, 0)),
    )[0]


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one complete JSON object."""
    return parse_object(text).isNotNull()
