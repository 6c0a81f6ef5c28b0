"""Encoded polyline decoding as native column expressions.

The encoded polyline format writes each coordinate delta as a zig-zag signed
integer in 5-bit groups, least significant first; a group with the 0x20 bit set
is followed by another group, and every group is offset by 63 to be printable.
Points are (lat, lon) pairs of deltas.  Decoding runs in two steps so that no
Python worker is needed: split the text into one array of signed deltas per row,
then explode and take running sums per shape with a window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One varint: any number of continuation characters ('_'..'~'), then one final
# character ('?'..'^').
_VARINT = r"[\x5F-\x7E]*[\x3F-\x5E]"


def _varint_value(token: Column) -> Column:
    idx = F.sequence(F.lit(0), F.length(token) - 1)
    groups = F.transform(
        idx,
        # Each 5-bit group is worth 32**i; powers of two keep the product exact.
        lambda i: ((F.ascii(F.substring(token, i + 1, 1)) - 63).cast("long")).bitwiseAND(F.lit(31))
        * F.pow(F.lit(32.0), i).cast("long"),
    )
    raw = F.aggregate(groups, F.lit(0).cast("long"), lambda acc, g: acc + g)
    half = F.shiftright(raw, 1)
    return F.when(raw.bitwiseAND(F.lit(1)) == 1, -half - 1).otherwise(half)


def polyline_deltas(encoded: Column) -> Column:
    """Array of signed integer deltas, alternating latitude and longitude."""
    tokens = F.regexp_extract_all(encoded, F.lit(_VARINT), F.lit(0))
    return F.transform(tokens, _varint_value)
