"""Column expressions for normalizing, concatenating and hashing strings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def title_case(text: Column | str) -> Column:
    """Capitalise by Unicode word boundaries: ``O'DRANE-EAST CC`` gives ``O'drane-East Cc``."""
    return F.collate(F.initcap(F.collate(text, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )


def join_text(cols: Iterable[Column | str], separator: str, null_text: str) -> Column:
    """Concatenate columns, replacing nulls with ``null_text`` instead of skipping them."""
    return F.concat_ws(separator, *(F.coalesce(col, F.lit(null_text)) for col in cols))


def hmac_sha256(secret: str, message: Column) -> Column:
    """Return the HMAC-SHA256 (RFC 2104) as lowercase hex. Both inputs are encoded as UTF-8."""
    key, block_size = secret.encode(), hashlib.sha256().block_size
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)
