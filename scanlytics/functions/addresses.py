"""IPv4 address and range arithmetic as native Spark column expressions.

An address is four runs of decimal digits joined by '.', each run 0 to 255.
Its numeric value is a*2^24 + b*2^16 + c*2^8 + d, held as a BIGINT so that
no intermediate product overflows.  Everything here stays inside whole-stage
code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_SHAPE = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
SINGLE_SHAPE = rf"^{ADDRESS_SHAPE}\z"
RANGE_SHAPE = rf"^{ADDRESS_SHAPE}-{ADDRESS_SHAPE}\z"


def _octets(text: Column) -> list[Column]:
    return [F.split_part(text, F.lit("."), F.lit(i)).try_cast("bigint") for i in range(1, 5)]


def address_value(text: Column) -> Column:
    """Numeric value of dotted IPv4 text, or NULL if the text is not an address."""
    parts = _octets(text)
    in_range = F.lit(True)
    for part in parts:
        in_range = in_range & part.isNotNull() & (part <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(text.rlike(SINGLE_SHAPE) & in_range, value)


def dotted(value: Column) -> Column:
    """Dotted text of a numeric IPv4 address."""
    return F.concat_ws(
        ".",
        *[F.shiftright(value, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)],
    )


def range_low_text(target: Column) -> Column:
    return F.split_part(target, F.lit("-"), F.lit(1))


def range_high_text(target: Column) -> Column:
    return F.split_part(target, F.lit("-"), F.lit(2))


def bit_length(value: Column) -> Column:
    """Number of bits needed to write a non-negative BIGINT; 0 for 0."""
    return F.when(value == 0, F.lit(0)).otherwise(F.length(F.bin(value))).cast("int")


def power_of_two(bits: Column) -> Column:
    """2 to the power ``bits`` as a BIGINT; exact for 0 to 62 bits."""
    return F.pow(F.lit(2), bits).cast("bigint")


def clear_low_bits(value: Column, bits: Column) -> Column:
    """``value`` with its ``bits`` lowest bits set to zero."""
    return value - F.pmod(value, power_of_two(bits))


def subnet24(value: Column) -> Column:
    """The /24 block of an address: its value with the last octet zeroed."""
    return value.bitwiseAND(F.lit(0xFFFFFF00).cast("bigint"))


def subnet24_text(value: Column) -> Column:
    """The /24 block of an address written as 'a.b.c.0'."""
    return F.concat(
        F.shiftright(value, 24).bitwiseAND(255).cast("string"),
        F.lit("."),
        F.shiftright(value, 16).bitwiseAND(255).cast("string"),
        F.lit("."),
        F.shiftright(value, 8).bitwiseAND(255).cast("string"),
        F.lit(".0"),
    )


def block16(value: Column) -> Column:
    """The /16 block number of an address, used as an equi-join bucket."""
    return F.shiftright(value, 16)


def block24(value: Column) -> Column:
    """The /24 block number of an address, used as an equi-join bucket."""
    return F.shiftright(value, 8)
