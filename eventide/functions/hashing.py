"""The visitor-bitmap hash.

A user's bitmap position is a polynomial string hash of the decimal user id:
``h = h * 61 + code(c)`` over its characters in wrapping signed 32-bit
arithmetic, then the low 29 bits.  Because 2**29 divides 2**32, the low bits
of the wrapped value equal the hash reduced modulo 2**bits at every step, so
the fold runs in ``long`` without overflow (ANSI mode raises on ``int``
overflow).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_MULTIPLIER = 61  # multiplier of the string hash
DEFAULT_BITS = 29     # bitmap of 2**29 positions


def bitmap_offset(text: Column, bits: int = DEFAULT_BITS,
                  multiplier: int = HASH_MULTIPLIER) -> Column:
    """Bitmap position of a string: the 61-multiplier hash masked to ``bits``."""
    if not 1 <= bits <= 31:
        raise ValueError("bits must lie in 1..31")
    modulus = F.lit(1 << bits).cast("long")
    chars = F.split(text, "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda acc, c: F.pmod(acc * multiplier + F.ascii(c).cast("long"), modulus))
