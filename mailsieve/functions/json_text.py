"""JSON parsing and serialisation for envelopes.

Records have no fixed schema, so their values are read as strings. Used directly, ``from_json``
then loses the original value types, reformats numbers and ignores trailing content after the
document. To preserve types and formatting, scalars are *marked* before parsing:

    "text"  becomes  "|text"
    1.50    becomes  "1.50|"
    NaN     becomes  "NaN|"

``is_string``, ``as_text`` and ``as_int`` operate on these marked values. Object keys are marked too.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substr,
    to_json,
    trim,
    try_element_at,
    when,
)

from mailsieve.functions.binding import let

_WHITESPACE = r"[ \t\n\r]*+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_CONTENT}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR = rf'(?s)"({_STRING_CONTENT})"?|(NaN|{_NUMBER})(?!{_WHITESPACE}:)'
_MARKED_SCALAR = rf'(")\|({_STRING_CONTENT}")|"([^"|]++)\|"'
_MARKED_INTEGER = r'"-?[0-9]++\|"'

_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def is_empty_container(text: Column) -> Column:
    """Return whether the text is an empty JSON object or array."""
    return text.rlike(
        rf"\A{_WHITESPACE}(?:\{{{_WHITESPACE}\}}|\[{_WHITESPACE}\]){_WHITESPACE}\z"
    )


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Return whether the first non-whitespace character is ``bracket``, as a cheap check before parsing."""
    return text.rlike(rf"\A{_WHITESPACE}\{bracket}")


def parse_string_array(text: Column) -> Column:
    """Parse a complete, non-empty JSON array of strings. Return null for any other input."""
    element_pattern = f"{_WHITESPACE}{_STRING}{_WHITESPACE}"
    is_string_array = text.rlike(
        rf"\A{_WHITESPACE}\[{element_pattern}(?:,{element_pattern})*+\]{_WHITESPACE}\z"
    )
    return when(is_string_array, from_json(text, "array<string>", _OPTIONS))


def parse_nested_objects(text: Column) -> Column:
    """Parse a complete JSON object of objects into nested maps of marked values, or null if invalid.

    A sentinel object is appended before parsing. Its key is unmarked, so the input cannot
    spoof it, and the parser only reaches it if the input contains exactly one document.
    """
    marked = regexp_replace(text, _SCALAR, '"$2|$1"')
    parsed = from_json(
        concat(lit("["), marked, lit(',{"end":{}}]')),
        "array<map<string, map<string, string>>>",
        _OPTIONS,
    )
    return let(
        parsed,
        lambda documents: when(
            map_contains_key(get(documents, 1), "end"), documents[0]
        ),
    )


def get_field(record: Column, name: str) -> Column:
    """Return the marked value of an object's field, using the last occurrence of a duplicate key."""
    matches = F.filter(map_entries(record), lambda entry: entry["key"] == f"|{name}")
    return try_element_at(matches, lit(-1))["value"]


def is_string(marked: Column) -> Column:
    """Return whether the original value was a JSON string."""
    return marked.startswith("|")


def as_string(marked: Column) -> Column:
    """Strip the marker from an object key or a value known to be a string."""
    return substr(marked, lit(2))


def as_text(marked: Column) -> Column:
    """Return a string's content, a number or boolean verbatim, or compact JSON. Null and NaN become null."""
    return let(
        marked,
        lambda value: when(is_string(value), as_string(value))
        .when(value == "NaN|", None)
        .when(value.endswith("|"), rtrim(value, lit("|")))
        .otherwise(regexp_replace(value, _MARKED_SCALAR, "$1$2$3")),
    )


def as_int(marked: Column) -> Column:
    """Parse a marked integer literal. Return null for other values or on 32-bit overflow."""
    return when(
        marked.rlike(r"\A-?[0-9]++\|\z"), rtrim(marked, lit("|")).try_cast("int")
    )


def as_flat_ints(marked: Column, depth: int) -> Column:
    """Flatten integer arrays nested exactly ``depth`` deep, preserving order. Return null for other values.

    An integer that overflows 32 bits becomes a null element.
    """
    pattern = _MARKED_INTEGER
    for _ in range(depth):
        pattern = rf"\[(?:{pattern},?)*+\]"
    integers = regexp_extract_all(marked, lit("-?[0-9]++"), 0).try_cast("array<int>")
    return when(marked.rlike(rf"\A{pattern}\z"), integers)


def to_json_string(text: Column) -> Column:
    """Serialise the text as a JSON string, including the quotes."""
    return trim(to_json(array(text)), lit("[]"))


def to_json_number(decimal: Column) -> Column:
    """Normalise a decimal string to JSON number syntax without losing precision: ``+07.`` becomes ``7``."""
    with_leading_digit = regexp_replace(decimal, r"\A([+-]?)\.", "$10.")
    return regexp_replace(with_leading_digit, r"\A\+?(-?)0*(?=[0-9])|\.(?![0-9])", "$1")


def to_json_object(members: Column) -> Column:
    """Build a JSON object from an array of members produced by ``to_json_member``."""
    return concat(lit("{"), array_join(members, ","), lit("}"))


def to_json_member(name: Column, value_json: Column) -> Column:
    """Build a ``"name":value`` member. The name must not require escaping."""
    return concat(lit('"'), name, lit('":'), value_json)
