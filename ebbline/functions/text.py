"""Text cleaning and strict parsing. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer such as ``-12``, or ``12.0`` as found in ids exported as floats."""
    return F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0)?\z", 1).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double, rejecting exponents, commas and padding."""
    return F.when(
        matches_fully(text, r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"),
        text.try_cast("double"),
    )


def parse_time(text: Column) -> Column:
    """A real date and time written like ``2024-01-31 09:05:00``."""
    pattern = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return F.when(matches_fully(text, pattern), text.try_cast("timestamp_ntz"))
