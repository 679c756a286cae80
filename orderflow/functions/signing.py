"""HMAC-SHA256 signatures as Spark expressions.

Spark has no HMAC function, but HMAC is two nested SHA-256 hashes over the key padded
to the block size and XORed with fixed bytes (RFC 2104). The pads depend only on the
key, so they are computed once on the driver and enter the plan as binary literals.
Note that this makes plans and event logs as sensitive as the key itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(key: bytes | str, message: Column) -> Column:
    """Lowercase hex HMAC-SHA256 of a binary column."""
    if isinstance(key, str):
        key = key.encode()
    inner, outer = _pads(key)
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(inner), message), 256))
    return F.sha2(F.concat(F.lit(outer), inner_digest), 256)
