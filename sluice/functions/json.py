"""Strict JSON typing on top of Spark's VARIANT.

``from_json`` cannot tell an absent key from a JSON null, and silently turns
the number 5 into the text '5'.  Parsing once into a VARIANT keeps the JSON
types, so validators can check them exactly.  Every helper returns a Column
and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; unreadable text gives NULL."""
    return F.try_parse_json(text)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    ``value`` is bound to a lambda variable (a one-element ``transform``), so
    the optimizer cannot copy its expression into every use, not even when it
    pushes a filter below the projection that computes it.  This keeps a JSON
    document parsed once however many checks read it.  ``body`` must take
    exactly one argument (a second one would receive the array index).
    """
    return F.transform(F.array(value), body)[0]


def at(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """JSON type name at ``path``: NULL if absent, 'VOID' for JSON null,
    'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'OBJECT<…>' or 'ARRAY<…>'."""
    return F.schema_of_variant(at(v, path)) if path != "$" else F.schema_of_variant(v)


def text(v: Column, path: str) -> Column:
    """Scalar at ``path`` as text (numbers in decimal); NULL if absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def string_only(v: Column, path: str) -> Column:
    """The value at ``path`` only if it is a JSON string, else NULL."""
    return F.when(kind(v, path) == "STRING", text(v, path))


def elements(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL if absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == "STRING", F.lit(False))


def is_optional_string(v: Column, path: str) -> Column:
    """Absent, JSON null or a JSON string."""
    k = kind(v, path)
    return k.isNull() | k.isin("VOID", "STRING")


def is_number_kind(k: Column) -> Column:
    return k.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")


def fields(v: Column, path: str = "$") -> Column:
    """The object at ``path`` as ``map<string, variant>``; NULL for other values."""
    return F.try_variant_get(v, path, "map<string,variant>")


def is_object(v: Column, path: str = "$") -> Column:
    # Casting to an empty struct recognises objects without copying or
    # describing their contents.
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def top_kind(v: Column, path: str = "$") -> Column:
    """Top-level JSON type at ``path``: NULL if absent, 'VOID' for JSON null,
    'OBJECT', 'ARRAY', or a scalar name such as 'STRING', 'BIGINT' or 'DECIMAL(2,1)'."""
    return F.substring_index(kind(v, path), "<", 1)


def has_kind(v: Column, path: str, allowed: tuple[str, ...], optional: bool = True) -> Column:
    """The value at ``path`` is of one of the ``allowed`` kinds; an absent value
    passes only when ``optional``.  One small expression per checked path, so
    predicates stay cheap even when the optimizer copies them into a pushed
    filter."""
    return F.coalesce(top_kind(v, path).isin(*allowed), F.lit(optional))


def is_array(v: Column, path: str) -> Column:
    return elements(v, path).isNotNull()


def is_present(v: Column, path: str) -> Column:
    return at(v, path).isNotNull()


def is_null_or_absent(v: Column, path: str) -> Column:
    k = kind(v, path)
    return k.isNull() | (k == "VOID")


def to_text(v: Column) -> Column:
    """Serialize a VARIANT back to compact JSON; JSON null gives SQL NULL."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


def key_count(v: Column) -> Column:
    """Number of top-level keys of a JSON object, NULL for other values."""
    return F.size(F.map_keys(fields(v)))
