"""Parse amounts with units, such as '16GB' and '1.37kg'. Unparseable input returns null instead of raising."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmill.functions.text import is_full_match

RAM_UNIT = "GB"
WEIGHT_UNIT = "kg"

INTEGER_PATTERN = r"[0-9]+"
DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
DRIVE_PATTERN = r"(?s)\A([0-9]{1,9}(?:\.[0-9]{1,6})?) ?(GB|TB) +(.+)\z"
GB_PER_TB = 1000

# Matches seller-entered amounts. A comma or point before three digits may be a thousands separator, so it is rejected.
LENIENT_AMOUNT_PATTERN = r"\A *([0-9]{1,9}(?:[.,][0-9]{1,2})?) *([A-Za-z]*) *\z"
# Conversion factors by unit; the '' key applies to amounts without a unit.
GB_PER_UNIT = {"": Decimal(1), "gb": Decimal(1), "mb": 1 / Decimal(1024)}
KG_PER_POUND = Decimal("0.45359237")
KG_PER_UNIT = {
    "": Decimal(1),
    "kg": Decimal(1),
    "g": Decimal("0.001"),
    "lb": KG_PER_POUND,
    "lbs": KG_PER_POUND,
}


def strip_unit(text: Column, unit: str) -> Column:
    """Remove all occurrences of `unit`, then trim spaces."""
    return F.trim(F.replace(text, F.lit(unit)))


def extract_amount_text(text: Column, unit: str, shape: str) -> Column:
    """Return the result of `strip_unit` if it fully matches the regex `shape`, otherwise null."""
    amount_text = strip_unit(text, unit)
    return F.when(is_full_match(amount_text, shape), amount_text)


def ram_gb(text: Column, shape: str = INTEGER_PATTERN) -> Column:
    """Parse a RAM size in gigabytes as an int."""
    return extract_amount_text(text, RAM_UNIT, shape).try_cast("int")


def weight_kg(text: Column) -> Column:
    """Parse a weight in kilograms as an unrounded double."""
    return extract_amount_text(text, WEIGHT_UNIT, DECIMAL_PATTERN).try_cast("double")


def parse_weight_kg(text: Column, shape: str = DECIMAL_PATTERN) -> Column:
    """Parse a weight in kilograms directly from string to decimal, rounding half up to two places."""
    return extract_amount_text(text, WEIGHT_UNIT, shape).try_cast("decimal(18,2)")


def tidy_decimal(digits: Column) -> Column:
    """Strip redundant zeros, with at least one decimal place in the result: '02.50' gives '2.5', '2' gives '2.0'."""
    decimal_text = F.when(digits.contains("."), digits).otherwise(
        F.concat(digits, F.lit(".0"))
    )
    return F.regexp_extract(decimal_text, r"\A0*([0-9]+\.(?:[0-9]*[1-9]|0))", 1)


def append_unit(amount: Column, unit: str) -> Column:
    """Append the unit suffix to the amount. Returns null for null input."""
    return F.concat(amount.cast("string"), F.lit(unit))


def convert_units(text: Column, factors: Mapping[str, Decimal]) -> Column:
    """Parse an amount with `LENIENT_AMOUNT_PATTERN` and multiply it by its unit's conversion factor.

    Returns an exact decimal. Units are case-insensitive.
    """
    amount = F.translate(
        F.regexp_extract(text, LENIENT_AMOUNT_PATTERN, 1), ",", "."
    ).try_cast("decimal(11,2)")
    factor_map = F.map_from_arrays(F.lit(list(factors)), F.lit(list(factors.values())))
    return amount * F.try_element_at(
        factor_map, F.lower(F.regexp_extract(text, LENIENT_AMOUNT_PATTERN, 2))
    )


def normalise_ram(text: Column) -> Column:
    """Convert RAM in any supported unit to whole gigabytes: '8192MB' gives '8GB'. Fractional results are null."""
    gigabytes = convert_units(text, GB_PER_UNIT)
    return F.when(gigabytes % 1 == 0, append_unit(gigabytes.cast("long"), RAM_UNIT))


def normalise_weight(text: Column) -> Column:
    """Convert a weight in any supported unit to kilograms with two decimal places: '4.4lb' gives '2.00kg'."""
    return append_unit(F.round(convert_units(text, KG_PER_UNIT), 2), WEIGHT_UNIT)


def drive_texts(storage: Column) -> Column:
    """The drives in a storage description: '240GB NVMe +  3TB Disk' gives ['240GB NVMe', '3TB Disk']."""
    return F.split(F.trim(storage), r" *\+ *")


def read_drive(drive: Column) -> tuple[Column, Column]:
    """Parse a drive's capacity in GB and type: '1.9TB NVMe' gives (1900.0, 'NVMe'). Both are null if unparseable."""
    amount, unit, kind = (
        F.nullif(F.regexp_extract(drive, DRIVE_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    gigabytes = amount.cast("decimal(15,6)") * F.when(
        unit == "TB", GB_PER_TB
    ).otherwise(1)
    return gigabytes.cast("double"), kind
