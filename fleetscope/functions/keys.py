"""Key columns: composite wire keys, their inverse, and stable row ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compose_key(host: Column, entity_id: Column) -> Column:
    """Wire key ``<host>_<id>``; a NULL part is written as the text ``null``."""
    return F.concat(
        F.coalesce(host, F.lit("null")), F.lit("_"), F.coalesce(entity_id, F.lit("null"))
    )


def split_wire_key(key: Column, sep: str = "_") -> tuple[Column, Column]:
    """Split ``<host>_<container id>`` at the last ``sep``: (host, container id).

    Container ids never hold ``sep`` but host names may: ``edge_1_c`` gives
    (``edge_1``, ``c``). A key without ``sep`` is all host, and its id is NULL.
    """
    parted = F.contains(key, F.lit(sep))
    rest = F.substring_index(key, sep, -1)
    host = F.substring(key, F.lit(1), F.length(key) - F.length(rest) - len(sep))
    return F.when(parted, host).otherwise(key), F.when(parted, rest)


def stable_uuid(*parts: Column) -> Column:
    """A lower-case 8-4-4-4-12 hex id that is a pure function of ``parts``.

    The same input position always yields the same id, so replays and
    re-runs write the same keys and never duplicate a row.
    """
    h = F.md5(F.concat_ws(":", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def long_to_be_bytes(n: Column) -> Column:
    """8-byte big-endian two's-complement encoding of a bigint (258 -> 00..01 02)."""
    return F.unhex(F.lpad(F.hex(n), 16, "0"))
