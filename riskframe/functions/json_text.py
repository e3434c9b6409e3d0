"""Strict JSON parsing for payloads that may be truncated or contain arbitrary text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.reuse import let

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING}|-(?!\d))*+)({_NUMBER})(?=\s*+[,}}\]])'


def quote_numbers(body: Column | str) -> Column:
    """Quote JSON numbers so that parsing preserves their original text.

    Otherwise, ``from_json`` turns ``0.50`` into ``'0.5'`` and ``7e0`` into ``'7.0'``.
    """
    return F.regexp_replace(body, _UP_TO_NEXT_NUMBER, '$1"$2"')


def parse_json_strict(body: Column | str, schema: str) -> Column:
    """Parse ``body``, returning null unless the entire text is one JSON value matching ``schema``.

    Plain ``from_json`` returns partial results for malformed input, ignores trailing text and
    accepts an object as a single-element array. To detect these cases, the body is wrapped in a
    map whose only other key must be the trailing sentinel.
    """
    parsed = F.from_json(
        F.concat(F.lit('{"entries":{"value":'), body, F.lit(',"ended":null}}')),
        f"entries map<string, {schema}>, unreadable string",
        {
            "columnNameOfCorruptRecord": "unreadable",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )

    def extract_value(wrapper: Column) -> Column:
        is_complete = F.map_keys(wrapper.entries) == F.lit(["value", "ended"])
        return F.when(
            is_complete & wrapper.unreadable.isNull(), wrapper.entries["value"]
        )

    return let(parsed, extract_value)
