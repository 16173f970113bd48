"""Column functions that read JSON values with exact type rules.

Entities arrive as schemaless JSON. Text is parsed once into Spark's VARIANT
type and every field is then read with one of the helpers below. Each helper
states which JSON types it accepts, so a string never turns into a number and
a number never turns into a boolean:

* ``as_text``    JSON string as is; number or boolean as its JSON text.
* ``as_string``  JSON string only.
* ``as_double``  JSON number only, as a double (80 and 80.0 are both 80.0).
* ``as_bool``    JSON true or false only.
* ``as_array``   JSON array, as ``array<variant>``.
* ``as_object``  JSON object, as ``map<string, variant>``.

Anything else (other types, JSON null, a missing field) gives SQL NULL. All
helpers are built-in Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names that schema_of_variant reports for JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The parser stops at the end of the first value. A text is therefore put in front of a
# marker in one array: only if it is exactly one value is the marker the second element.
_MARKER = "end of value"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_value(text: Column | str, kind: str, marker: str, is_marker) -> Column:
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f",{marker}]"))
    parsed = F.from_json(wrapped, f"array<{kind}>", _STRICT)
    # As the argument of a lambda function, the parsed text is worked out once.
    whole = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & is_marker(F.get(p, F.lit(1))), F.get(p, F.lit(0))))
    return F.get(whole, F.lit(0))


def parse_array(text: Column | str) -> Column:
    """Parse JSON text into ``array<variant>``; NULL unless it is one JSON array and nothing else."""
    return _only_value(
        text, "array<variant>", f'["{_MARKER}"]', lambda m: F.try_variant_get(F.get(m, F.lit(0)), "$", "string") == _MARKER
    )


def parse_value(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL unless it is one JSON value and nothing else."""
    return _only_value(text, "variant", f'"{_MARKER}"', lambda m: F.try_variant_get(m, "$", "string") == _MARKER)


def field(v: Column | str, name: str) -> Column:
    """Field ``name`` of a variant object, as a variant (NULL if absent)."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(_col(v), f"$['{escaped}']", "variant")


def json_type(v: Column | str) -> Column:
    """The JSON type of a variant as Spark names it (STRING, BIGINT, OBJECT<..>, ...)."""
    return F.schema_of_variant(_col(v))


def is_object(v: Column | str) -> Column:
    """True when the variant holds a JSON object (cheap: no field is copied)."""
    return F.coalesce(F.try_variant_get(_col(v), "$", "struct<>").isNotNull(), F.lit(False))


def is_number(v: Column | str) -> Column:
    t = json_type(v)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def type_name(v: Column | str) -> Column:
    """The JSON type of a variant by its own name: string, number, boolean, object, array or null."""
    t = json_type(v)
    return (
        F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def as_text(v: Column | str) -> Column:
    """JSON string as is, a number or boolean as its JSON text, else NULL."""
    v = _col(v)
    t = json_type(v)
    scalar = ~(t.startswith("OBJECT") | t.startswith("ARRAY"))
    return F.when(scalar, F.try_variant_get(v, "$", "string"))


def as_string(v: Column | str) -> Column:
    """JSON string as is, else NULL."""
    v = _col(v)
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column | str) -> Column:
    """JSON number as a double, else NULL."""
    v = _col(v)
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_bool(v: Column | str) -> Column:
    """JSON true or false, else NULL (the string "false" is NULL too)."""
    v = _col(v)
    return F.when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def as_array(v: Column | str) -> Column:
    """JSON array as ``array<variant>``, else NULL."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def as_object(v: Column | str) -> Column:
    """JSON object as ``map<string, variant>`` (names exactly as written), else NULL."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def text_of(v: Column | str, name: str) -> Column:
    return as_text(field(v, name))


def string_of(v: Column | str, name: str) -> Column:
    return as_string(field(v, name))


def double_of(v: Column | str, name: str) -> Column:
    return as_double(field(v, name))


def bool_of(v: Column | str, name: str) -> Column:
    return as_bool(field(v, name))


def object_size(v: Column | str) -> Column:
    """Number of entries of a JSON object, NULL if the value is not an object."""
    m = as_object(v)
    return F.when(m.isNotNull(), F.size(m))


def array_size(v: Column | str) -> Column:
    """Number of elements of a JSON array, NULL if the value is not an array."""
    a = as_array(v)
    return F.when(a.isNotNull(), F.size(a))


def to_json_text(v: Column | str) -> Column:
    """Serialize a variant (or a map of variants) back to compact JSON text."""
    return F.to_json(_col(v))


def with_fields(obj: Column | str, values: dict[str, Column]) -> Column:
    """JSON text of object ``obj`` with the named fields set to string ``values``.

    Any earlier fields of those names are replaced; a field whose value is NULL
    is left out. All other fields are kept as sent.
    """
    kept = F.map_filter(as_object(obj), lambda k, _v: ~k.isin(*values))
    entries = [part for name, value in values.items() for part in (F.lit(name), value.cast("variant"))]
    return F.to_json(F.map_concat(kept, F.map_filter(F.create_map(*entries), lambda _k, v: v.isNotNull())))


def with_field(obj: Column | str, name: str, value: Column) -> Column:
    """JSON text of object ``obj`` with one field set (see ``with_fields``)."""
    return with_fields(obj, {name: value})
