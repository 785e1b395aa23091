"""Column-expression helpers (all JVM-side built-ins, no Python UDFs)."""

from tessera.functions.hashing import hash_fraction, md5_prefix_salt
from tessera.functions.jsonv import (
    json_kind,
    json_text,
    json_text_or_empty,
    parse_json_or_null,
)
from tessera.functions.times import (
    epoch_ms_to_text,
    text_to_instant,
)

__all__ = [
    "epoch_ms_to_text",
    "hash_fraction",
    "json_kind",
    "json_text",
    "json_text_or_empty",
    "md5_prefix_salt",
    "parse_json_or_null",
    "text_to_instant",
]
