"""Hash expressions used by fixed-memory visitor counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the string hash and the bitmap size (2^29 bits = 64 MiB) of the
# one-hash Bloom filter that counts hourly visitors.
BITMAP_SEED = 61
BITMAP_BITS = 29


def bitmap_offset(col: Column, seed: int = BITMAP_SEED, bits: int = BITMAP_BITS) -> Column:
    """Bit offset of an id: fold ``h = h * seed + code(c)`` over its decimal text.

    The fold starts at 0 and keeps the low ``bits`` bits.  Reducing modulo
    ``2^bits`` at every step gives the same low bits as wrapping 64-bit
    arithmetic, and keeps every intermediate value small so ANSI overflow
    checks never trigger.
    """
    modulus = F.lit(1 << bits).cast("long")
    chars = F.split(col.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda acc, ch: F.pmod(acc * F.lit(seed) + F.ascii(ch).cast("long"), modulus))
