"""Decoding of decimals that change capture sends as base64 bytes.

Without a decimal mode the capture connector sends a ``decimal(p,s)`` as
base64 text of the big-endian two's-complement unscaled integer, so
``"CGY="`` (0x0866 = 2150) is 21.50.  Decoding uses built-in functions only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading bytes that only repeat the sign, by the sign.
_SIGN_BYTES = {False: "^(00)+(?=[0-7])", True: "^(FF)+(?=[89A-F])"}
_LONG_BYTES = 7  # this many bytes, and their sign, are exact in a long; more would exceed 16 digits
MAX_PRECISION = 16


def base64_decimal(text: Column, precision: int = 5, scale: int = 2) -> Column:
    """``decimal(precision, scale)`` of base64 two's-complement text of any length; bad or out-of-range text gives NULL."""
    if precision > MAX_PRECISION:
        raise ValueError(f"precision is at most {MAX_PRECISION}")
    hexed = F.hex(F.try_to_binary(text, F.lit("base64")))
    negative = hexed.rlike("^[89A-F]")
    short = F.when(negative, F.regexp_replace(hexed, _SIGN_BYTES[True], "")).otherwise(F.regexp_replace(hexed, _SIGN_BYTES[False], ""))
    nbytes = (F.length(short) / 2).cast("int")
    unsigned = F.conv(F.when(nbytes.between(1, _LONG_BYTES), short), 16, 10).cast("bigint")
    signed = F.when(negative, unsigned - F.call_function("shiftleft", F.lit(1).cast("bigint"), nbytes * 8)).otherwise(unsigned)
    exact = signed.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(F.abs(signed) < F.lit(10**precision), exact.try_cast(f"decimal({precision},{scale})"))
