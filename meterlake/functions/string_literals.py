"""Parsers for Python dict literals and JSON objects whose keys and values are strings.

The input is only pattern-matched, never evaluated. An escaped lone surrogate cannot be encoded in
UTF-8 and becomes a question mark.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.values import typed_literal

_NAMED_ESCAPE = r"N\{(\w++(?:[ -]++\w++)*+)\}"
_CODE_POINT_ESCAPE = (
    r"x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4}|"
    + _NAMED_ESCAPE
)
_CHARACTER_NAME = rf"\\(?:\\|{_NAMED_ESCAPE})"
_PYTHON_ESCAPE = rf"\\(?:{_CODE_POINT_ESCAPE}|[0-7]{{1,3}}|[^xuUN])"
_PYTHON_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\r\n]++|{_PYTHON_ESCAPE})*+{quote}" for quote in "'\""
)
# JSON writers escape characters above U+FFFF as surrogate pairs, which are decoded as a unit.
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_STRING_SEGMENT = rf"[^\\]++|{_SURROGATE_PAIR}|{_PYTHON_ESCAPE}"

_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

# Python's single-character escape sequences. An escaped newline is a line continuation.
_LETTER_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
    "\n": "",
}


def parse_python_record(text: Column) -> Column:
    """Parse a dict of strings into an array of alternating keys and values, or null if invalid."""
    char_names = F.array_remove(
        F.regexp_extract_all(text, F.lit(_CHARACTER_NAME), 1), ""
    )
    is_record = _is_record(text, _PYTHON_STRING, trailing_comma=True)
    is_record &= F.forall(char_names, lambda name: _lookup_code_point(name).isNotNull())
    literals = F.regexp_extract_all(text, F.lit(_PYTHON_STRING), 0)
    return F.when(is_record, F.transform(literals, _decode_string))


def parse_json_record(text: Column) -> Column:
    """Parse a strict JSON object of strings into a map, or null if invalid."""
    is_record = _is_record(text, _JSON_STRING, trailing_comma=False)
    return F.when(is_record, F.from_json(text, "map<string,string>"))


def _is_record(text: Column, string_pattern: str, trailing_comma: bool) -> Column:
    """Check that the entire text is ``{key: value, ...}`` with strings matching the pattern."""
    whitespace = r"[ \t\r\n]*+"
    field = rf"{whitespace}(?:{string_pattern}){whitespace}:{whitespace}(?:{string_pattern}){whitespace}"
    optional_comma = rf"(?:,{whitespace})?" if trailing_comma else ""
    return text.rlike(
        rf"\A{whitespace}\{{{field}(?:,{field})*+{optional_comma}\}}{whitespace}\z"
    )


def _decode_string(literal: Column) -> Column:
    unquoted = literal.substr(F.lit(2), F.length(literal) - 2)
    segments = F.regexp_extract_all(unquoted, F.lit(_STRING_SEGMENT), 0)
    decoded = F.array_join(F.transform(segments, _decode_segment), "")
    return F.when(literal.contains("\\"), decoded).otherwise(unquoted)


def _lookup_code_point(char_name: Column) -> Column:
    """Return the code point for a Unicode character name, or null if the name is unknown."""
    return F.try_reflect(F.lit("java.lang.Character"), F.lit("codePointOf"), char_name)


def _decode_segment(piece: Column) -> Column:
    """Decode one escape sequence. Plain text and unrecognized escapes are returned unchanged."""
    escape = F.substr(piece, F.lit(2))
    digits = F.substr(piece, F.lit(3))
    escape_map = typed_literal(_LETTER_ESCAPES, "map<string,string>")
    hex_code = (
        F.when(escape.rlike(r"\A[xuU]"), digits)
        .when(escape.rlike(r"\A[0-7]"), F.conv(escape, 8, 16))
        .when(
            escape.startswith("N"),
            F.conv(_lookup_code_point(F.btrim(digits, F.lit("{}"))), 10, 16),
        )
    )
    # Prepend a byte order mark so that an escaped U+FEFF is not consumed as one.
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(hex_code, 8, "0")))
    utf16 = F.unhex(F.replace(piece, F.lit("\\u"), F.lit("")))
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(piece.rlike(_SURROGATE_PAIR), F.decode(utf16, "UTF-16BE"))
        .otherwise(
            F.coalesce(
                F.try_element_at(escape_map, escape), F.decode(utf32, "UTF-32"), piece
            )
        )
    )
