"""Column functions: JSON field access with exact type rules, and key helpers."""
from fleetscope.functions.json import (
    array_size,
    as_array,
    as_bool,
    as_double,
    as_object,
    as_string,
    as_text,
    bool_of,
    double_of,
    field,
    is_object,
    object_size,
    parse_array,
    parse_value,
    string_of,
    text_of,
    to_json_text,
    with_field,
)
from fleetscope.functions.keys import (
    compose_key,
    long_to_be_bytes,
    split_wire_key,
    stable_uuid,
)

__all__ = [
    "array_size",
    "as_array",
    "as_bool",
    "as_double",
    "as_object",
    "as_string",
    "as_text",
    "bool_of",
    "compose_key",
    "double_of",
    "field",
    "is_object",
    "long_to_be_bytes",
    "object_size",
    "parse_array",
    "parse_value",
    "split_wire_key",
    "stable_uuid",
    "string_of",
    "text_of",
    "to_json_text",
    "with_field",
]
