"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column) -> Column:
    """The fields of a JSON object as text, or null when ``text`` is anything else.

    The parser stops at the end of the first value, so whatever follows it
    would pass unseen. The text is therefore read inside an object and counted
    inside a list: only a single complete value fits both.
    """
    inside = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":true}')),
                         "value map<string,string>, end boolean", STRICT)
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(inside["end"] & single, inside["value"])
