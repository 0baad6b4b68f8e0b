"""Base62 short codes as pure column arithmetic (no Python on executors)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digit alphabet of the short codes: digits, then lowercase, then uppercase.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

# 62**11 exceeds 2**63, so eleven digits cover every non-negative long.
_MAX_DIGITS = 11


def _digit(value: Column, power: int) -> Column:
    place = F.call_function("div", value, F.lit(62**power).cast("bigint")) % 62
    return F.lit(ALPHABET).substr(place.cast("int") + 1, F.lit(1))


def encode(value: Column) -> Column:
    """Base62 text of a non-negative long, most significant digit first, no padding.

    Negative or null input gives null.
    """
    value = value.cast("bigint")
    padded = F.concat(*[_digit(value, p) for p in range(_MAX_DIGITS - 1, -1, -1)])
    return F.when(value >= 0, F.regexp_replace(padded, r"^0+(?=.)", ""))


def encode_fixed(value: Column, width: int) -> Column:
    """Base62 text of ``value mod 62**width`` left-padded to exactly ``width`` digits."""
    value = F.pmod(value.cast("bigint"), F.lit(62**width).cast("bigint"))
    return F.concat(*[_digit(value, p) for p in range(width - 1, -1, -1)])


def decode(code: Column) -> Column:
    """The long behind a Base62 code, or null for a bad character or overflow.

    Leading zeros are ignored and the empty code decodes to 0.
    """
    alphabet = F.lit(ALPHABET)

    def step(acc, ch):
        place = F.position(ch, alphabet) - 1
        grown = F.try_add(F.try_multiply(acc, F.lit(62).cast("bigint")), place.cast("bigint"))
        return F.when(place >= 0, grown)

    return F.aggregate(F.split(code, ""), F.lit(0).cast("bigint"), step)
