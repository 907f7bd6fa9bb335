"""Column-level helpers: native Spark SQL expressions, no Python UDFs."""

from adlens.functions.text import is_blank, not_blank, split_keep_empty, utf16_length
from adlens.functions.numbers import parse_int_text, parse_double_text, is_int_text, is_double_text
from adlens.functions.geohash import in_china_bounds, with_geohash
from adlens.functions.device_ids import primary_user_id, all_user_ids
from adlens.functions.labels import media_label, client_label, device_label

__all__ = [
    "is_blank", "not_blank", "split_keep_empty", "utf16_length",
    "parse_int_text", "parse_double_text", "is_int_text", "is_double_text",
    "with_geohash", "in_china_bounds", "primary_user_id", "all_user_ids",
    "media_label", "client_label", "device_label",
]
