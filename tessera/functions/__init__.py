"""Column expressions shared by the jobs: hash keys, mart ids, value decoders."""

from tessera.functions.decode import decode_value, encode_value
from tessera.functions.keys import hash_key, mart_id, non_empty

__all__ = ["decode_value", "encode_value", "hash_key", "mart_id", "non_empty"]
