"""Strict parsing of lines that must contain exactly one JSON object.

Spark's JSON reader accepts single quotes, ignores trailing content after the first value and partially parses
malformed objects. These expressions reject all such input so that invalid lines can be quarantined.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
DECIMAL_NUMBER = r"\A\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"
HUGE_NUMBER = r"[0-9][eE]\+?[0-9]{3}|[0-9]{200}"
STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
STRING_MARKER = "s"

# Maps a value's first character to its JSON type, after strings have been prefixed with STRING_MARKER.
TYPE_BY_FIRST_CHAR = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_object(line: Column, member_names: list[str]) -> Column:
    """Parse the named top-level members into a struct of strings, or null if the line is not one valid JSON object.

    Names are case-sensitive, and duplicate keys keep their last value. Strings are decoded, other values
    are returned as JSON text, and missing or null members are null.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in member_names)
    return _parse_single_value(line, f"struct<{fields_ddl}>", member_names[0])


def member_types(line: Column) -> Column:
    """Return an array of (field_name, json_type) for the top-level members of a JSON object.

    Duplicate keys appear once, with the type of their last value. Return null if the line is not one valid object.
    """
    # "4" and 4 are indistinguishable when parsed as strings, so prefix every string literal with a marker.
    marked_line = F.regexp_replace(line, STRING_LITERAL, f'"{STRING_MARKER}$1')
    members = F.map_entries(
        _parse_single_value(marked_line, "map<string, string>", "seal")
    )
    return F.transform(
        _evaluate_once(members, _deduplicate_members),
        lambda member: F.struct(
            F.substr(member["key"], F.lit(2)).alias("field_name"),
            _json_type(member["value"]).alias("json_type"),
        ),
    )


def parse_number(text: Column, line: Column) -> Column:
    """Parse `text`, a member value from `line`, as a double. Return null if it is not numeric."""
    # The parser renders numbers that overflow a double as a quoted Infinity. A string can have the same value,
    # so also require a very large number outside the line's string literals.
    is_overflow = text.isin('"Infinity"', '"-Infinity"') & F.regexp_replace(
        line, STRING_LITERAL, ""
    ).rlike(HUGE_NUMBER)
    overflow_value = F.when(is_overflow, F.btrim(text, F.lit('"')).cast("double"))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double")).otherwise(
        overflow_value
    )


def _parse_single_value(line: Column, value_type: str, sentinel_key: str) -> Column:
    """Parse the line as `[line, sentinel]` and return its value, or null unless it is exactly one JSON value.

    The sentinel must parse as the second of two items. It is a hash of the line, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['),
        line,
        F.lit(f',{{"{sentinel_key}":"'),
        sentinel,
        F.lit('"}]}'),
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["damage"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)[sentinel_key] == sentinel)
        )
        return F.when(is_valid, F.get(items, 0))

    return _evaluate_once(
        F.from_json(
            wrapped, f"items array<{value_type}>, damage string", STRICT_OPTIONS
        ),
        unwrap,
    )


def _deduplicate_members(members: Column) -> Column:
    keys = members["key"]
    deduped = F.filter(
        members,
        lambda member, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), member["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), members).otherwise(
        deduped
    )


def _json_type(marked_text: Column) -> Column:
    json_type = F.when(marked_text.isNull(), "null")
    for first_char, type_name in TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(marked_text.startswith(first_char), type_name)
    return json_type.otherwise("number")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it multiple times."""
    return F.transform(F.array(value), func)[0]
