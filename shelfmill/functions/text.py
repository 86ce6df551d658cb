"""Parse composite descriptions into separate fields. Null input produces null fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Regex patterns for parsing CPU and GPU descriptions.
FIRST_WORD_PATTERN = r"\w+"
CLOCK_SPEED_PATTERN = r"(?i)\d+\.?\d*\s*ghz"
BRAND_OR_SPEED_PATTERN = r"(?i)^\S+\s+|\s+\d+\.?\d*\s*ghz"
LEADING_WORD_PATTERN = r"^\w+"
LEADING_WORD_AND_SPACE_PATTERN = r"^\w+\s?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def split_last_token(text: Column, default: str = UNKNOWN) -> tuple[Column, Column]:
    """Split on the last space, returning the trimmed prefix and the last token.

    'Full HD 1920x1080' gives ('Full HD', '1920x1080'); '1440x900' gives (`default`, '1440x900').
    """
    last_token = F.substring_index(text, " ", -1)
    prefix = F.trim(F.left(text, F.length(text) - F.length(last_token)))
    return F.when(prefix == "", default).otherwise(prefix), last_token


def split_first_word(text: Column) -> tuple[Column, Column]:
    """Split into the leading word ('' if none) and the remainder, e.g. ('AMD', 'Radeon Pro 455')."""
    return F.regexp_extract(text, LEADING_WORD_PATTERN, 0), F.regexp_replace(
        text, LEADING_WORD_AND_SPACE_PATTERN, ""
    )


def split_brand_model_speed(text: Column) -> tuple[Column, Column, Column]:
    """Parse a CPU description, e.g. into ('Intel', 'Core i5 7200U', '2.5GHz'). A missing brand or speed is ''."""
    return (
        F.regexp_extract(text, FIRST_WORD_PATTERN, 0),
        F.regexp_replace(text, BRAND_OR_SPEED_PATTERN, ""),
        F.regexp_extract(text, CLOCK_SPEED_PATTERN, 0),
    )
