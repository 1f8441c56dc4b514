"""String expressions for blank checks, tokenization, line escaping and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to escape in line-delimited files, and their percent-encoded replacements.
LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def has_content(text: Column) -> Column:
    """Check that a string is not null, empty or only Unicode whitespace. No-break spaces count as content."""
    return text.isNotNull() & text.rlike(r"[\P{IsWhite_Space}\u00a0\u2007\u202f]")


def distinct_words(*columns: Column | str) -> Column:
    """Tokenize strings or string arrays in any script into distinct lowercase words, ignoring nulls."""
    text = F.lower(F.concat_ws(" ", *columns))
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}_]+"), 0)
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def lower_hex(data: Column | str) -> Column:
    """Encode bytes as lowercase hexadecimal."""
    return F.lower(F.hex(data))


def escape_line(text: Column) -> Column:
    """Escape a string so that it can be stored as a single line."""
    for char, escaped in LINE_ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def unescape_line(line: Column) -> Column:
    """Restore a string escaped by `escape_line`."""
    for char, escaped in reversed(LINE_ESCAPES):
        line = F.replace(line, F.lit(escaped), F.lit(char))
    return line


def six_decimals(number: Column) -> Column:
    """Format a double's shortest decimal representation to six fixed places, rounding half away from zero.

    The JVM prints some very large doubles with more digits than are needed to identify them, so for
    those values the shortest representation that round-trips is selected first.
    """
    magnitude = F.abs(number)
    candidates = [
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[
            F.when(text.try_cast("double") == magnitude, text)
            for text in candidates[:2]
        ],
        candidates[2],
    )
    digits = F.replace(F.substring_index(shortest, "e", 1), F.lit("."))
    integer_part = F.rpad(
        digits, F.substring_index(shortest, "e", -1).try_cast("int") + 1, F.lit("0")
    )
    formatted_large = F.concat(
        F.when(number < 0, "-").otherwise(""), integer_part, F.lit(".000000")
    )
    return F.coalesce(
        F.when(magnitude >= 1e16, formatted_large), F.format_string("%f", number)
    )
