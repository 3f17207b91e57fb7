"""CSV helpers: lookup file parsing, and escaping that keeps each row on a single line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINE_BREAKS = "\n\r"

# An escape sequence is this character plus a letter. Ordinary values lack it and stay unchanged.
_ESCAPE_CHAR = "\N{SYMBOL FOR ESCAPE}"
_ESCAPE_CODES = {"\n": "n", "\r": "r", "\\": "b", _ESCAPE_CHAR: "e"}
# Matches a comma followed by a quoted field (with backslash-escaped quotes) or an unquoted field.
_FIELD_PATTERN = r',("(?:[^"\\]++|\\"?+)*+"|[^,]*+)'


def escape_chars(text: Column, chars: str = LINE_BREAKS) -> Column:
    """Replace each of ``chars`` in ``text`` with its escape sequence. Reversed by ``unescaped``."""
    for char in _ESCAPE_CHAR + chars:
        text = F.replace(text, F.lit(char), F.lit(_ESCAPE_CHAR + _ESCAPE_CODES[char]))
    return text


def unescaped(text: Column) -> Column:
    """Replace each escape sequence in ``text`` with the original character."""
    for char, code in _ESCAPE_CODES.items():
        text = F.replace(text, F.lit(_ESCAPE_CHAR + code), F.lit(char))
    return text


def strip_trailing_zeros(amount: Column) -> Column:
    """Format a decimal as a string without trailing zeros. Its scale must be positive."""
    text = amount.cast("string")
    trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    # With ANSI mode off, tiny amounts use scientific notation; exponent zeros must be kept.
    return F.when(amount == 0, "0").when(text.contains("E"), text).otherwise(trimmed)


def split_lines(content: Column) -> Column:
    """Split a lookup file into non-empty lines on LF or CRLF, even inside quotes."""
    text = F.regexp_replace(content, rf"\A{UTF8_BOM}", "")
    return F.array_remove(F.split(text, r"\r?\n"), "")


def fields_of(line: Column) -> Column:
    """Split a lookup file line into untrimmed fields. An unclosed quote is treated as a literal."""

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('\\"'), F.lit('"')
        )
        return unescaped(F.when(field.like('"%"'), unquoted).otherwise(field))

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)),
        parse_field,
    )
