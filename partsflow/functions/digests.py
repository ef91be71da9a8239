"""128-bit hashes of wide rows and large sets, used to reduce shuffle size and avoid materializing groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(*columns: str) -> Column:
    """Return a null-safe MD5 hash of the given columns."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def set_digest(*columns: str) -> Column:
    """Return an order-independent aggregate hash of a group's members. Members must be distinct."""
    return F.struct(
        F.bit_xor(F.xxhash64(F.lit(1), *columns)).alias("high"),
        F.bit_xor(F.xxhash64(F.lit(2), *columns)).alias("low"),
    )
