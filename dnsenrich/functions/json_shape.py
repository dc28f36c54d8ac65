"""Strict, JVM-side decoding of JSON bodies into typed columns.

A body is parsed once into a VARIANT.  A *shape* then describes what each member
must be; :func:`decode` turns a shape into two Column expressions, the typed
value and a flag saying whether the body really has that shape.  Unlike
``from_json``, a number written as text, an object where a list belongs or a
short pair makes the flag false instead of quietly becoming null.

Rules shared by every shape:

* an absent member is null;
* a JSON ``null`` is null where the shape is ``nullable``, otherwise a failure;
* a member of the wrong JSON type is a failure;
* members that the shape does not name are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("DOUBLE", "FLOAT")


def parse(body: Column) -> Column:
    """Parse JSON text into a VARIANT; malformed or empty text gives null."""
    return F.try_parse_json(body)


def member(v: Column, name: str) -> Column:
    """The member ``name`` of an object as a VARIANT; null when absent or ``v`` is no object."""
    return F.try_variant_get(v, f'$["{name}"]', "variant")


def kind(v: Column) -> Column:
    """JSON type of a VARIANT scalar: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_array(v: Column) -> Column:
    """``array<variant>`` when ``v`` is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object_map(v: Column) -> Column:
    """``map<string,variant>`` when ``v`` is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


@dataclass(frozen=True)
class Scalar:
    """A JSON scalar read as a Spark type.

    ``json`` is one of ``integer``, ``number``, ``string``, ``boolean``; ``spark``
    the Spark type name to read it as.  A ``number`` read as ``bigint`` is
    truncated toward zero.  ``nullable`` accepts a JSON null; ``required``
    rejects an absent value.
    """

    json: str
    spark: str
    nullable: bool = True
    required: bool = False


@dataclass(frozen=True)
class Array:
    element: object
    nullable: bool = True
    required: bool = False


@dataclass(frozen=True)
class Object:
    fields: tuple  # of (name, shape)
    nullable: bool = True
    required: bool = False


@dataclass(frozen=True)
class Pair:
    """A JSON array read by position; extra trailing elements are ignored."""

    names: tuple  # output field names
    shapes: tuple  # element shapes, each required and not nullable
    nullable: bool = False
    required: bool = True


@dataclass(frozen=True)
class Absent:
    """Wraps a list shape whose absent member reads as an empty list of ``list_type``."""

    shape: object
    list_type: object = None


def _scalar_ok(v: Column, shape: Scalar) -> Column:
    k = kind(v)
    if shape.json == "integer":
        return k.isin(*_INTEGER_KINDS)
    if shape.json == "number":
        return k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL")
    if shape.json == "string":
        return k == "STRING"
    if shape.json == "boolean":
        return k == "BOOLEAN"
    raise ValueError(f"unknown JSON scalar {shape.json}")


def _missing_ok(v: Column, shape) -> Column:
    """Acceptance of an absent (SQL null) or JSON-null value."""
    return F.when(v.isNull(), F.lit(not shape.required)).otherwise(F.lit(shape.nullable) & is_json_null(v))


def decode(v: Column, shape) -> tuple[Column, Column]:
    """Return ``(value, ok)`` for VARIANT ``v`` read with ``shape``.

    ``ok`` is never null.  ``value`` is null wherever the JSON value is absent or
    null; callers null the whole record when any ``ok`` is false.
    """
    if isinstance(shape, Scalar):
        present = v.isNotNull() & ~is_json_null(v)
        ok = F.when(present, _scalar_ok(v, shape)).otherwise(_missing_ok(v, shape))
        return F.when(present, F.try_variant_get(v, "$", shape.spark)), ok
    if isinstance(shape, Array):
        arr = as_array(v)

        def elem_value(e):
            return decode(e, shape.element)[0]

        def elem_ok(e):
            return decode(e, shape.element)[1]

        ok = F.when(arr.isNotNull(), F.forall(arr, elem_ok)).otherwise(_missing_ok(v, shape))
        return F.transform(arr, elem_value), ok
    if isinstance(shape, Object):
        is_obj = kind(v).startswith("OBJECT")
        values, oks = [], []
        for name, sub in shape.fields:
            val, sub_ok = decode(member(v, name), sub)
            values.append(val.alias(name))
            oks.append(sub_ok)
        all_ok = oks[0]
        for o in oks[1:]:
            all_ok = all_ok & o
        present = v.isNotNull() & ~is_json_null(v)
        ok = F.when(present, is_obj & all_ok).otherwise(_missing_ok(v, shape))
        return F.when(present & is_obj, F.struct(*values)), ok
    if isinstance(shape, Pair):
        arr = as_array(v)
        values, oks = [], [F.size(arr) >= len(shape.shapes)]
        for i, (name, sub) in enumerate(zip(shape.names, shape.shapes)):
            val, sub_ok = decode(F.get(arr, i), sub)
            values.append(val.alias(name))
            oks.append(sub_ok)
        all_ok = oks[0]
        for o in oks[1:]:
            all_ok = all_ok & o
        ok = F.when(arr.isNotNull(), all_ok).otherwise(_missing_ok(v, shape))
        return F.when(arr.isNotNull(), F.struct(*values)), ok
    if isinstance(shape, Absent):
        val, ok = decode(v, shape.shape)
        return F.when(v.isNull(), F.array().cast(shape.list_type)).otherwise(val), v.isNull() | ok
    raise TypeError(f"unknown shape {shape!r}")


# ------------------------------------------------------------------ fast path
#
# Most bodies are well formed.  For them one native call, ``schema_of_variant``,
# describes every member's JSON type at once (list elements merged), and a
# regular expression built from the shape checks it; the typed value is then a
# single native cast.  Two things the merged schema cannot show are covered
# conservatively: a JSON null hidden among list elements (any body containing
# the text ``null`` takes the strict path) and pairs, whose positions merge into
# VARIANT (shapes with pairs always take the strict path).

_NUMBER_RE = r"(?:BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))"
_INTEGER_RE = r"(?:BIGINT|INT|SMALLINT|TINYINT)"
_ANY_SCALAR_RE = r"(?:[A-Z]+|DECIMAL\(\d+,\d+\))"


def schema_pattern(shape) -> str | None:
    """Regular expression for ``schema_of_variant`` strings that satisfy ``shape``; None if not expressible."""
    if isinstance(shape, Scalar):
        base = {"integer": _INTEGER_RE, "number": _NUMBER_RE, "string": "STRING", "boolean": "BOOLEAN"}[shape.json]
        return f"(?:{base}|VOID)" if shape.nullable else base
    if isinstance(shape, Array):
        inner = schema_pattern(shape.element)
        if inner is None:
            return None
        arr = f"ARRAY<(?:{inner}|VOID)>"
        return f"(?:{arr}|VOID)" if shape.nullable else arr
    if isinstance(shape, Object):
        entries, names = [], []
        for name, sub in shape.fields:
            p = schema_pattern(sub)
            if p is None:
                return None
            entries.append(f"{re.escape(name)}: {p}")
            names.append(re.escape(name))
        unknown = f"(?!(?:{'|'.join(names)}): )[A-Za-z0-9_]+: {_ANY_SCALAR_RE}"
        entry = "(?:" + "|".join(entries + [unknown]) + ")"
        obj = f"OBJECT<(?:{entry}(?:, {entry})*)?>"
        return f"(?:{obj}|VOID)" if shape.nullable else obj
    return None


def spark_type(shape) -> str:
    """Spark DDL type of the value a shape decodes to."""
    if isinstance(shape, Scalar):
        return shape.spark
    if isinstance(shape, Array):
        return f"array<{spark_type(shape.element)}>"
    if isinstance(shape, Object):
        return "struct<" + ",".join(f"`{n}`:{spark_type(s)}" for n, s in shape.fields) + ">"
    raise TypeError(f"no native type for {shape!r}")


def decode_body(v: Column, shape, body: Column) -> tuple[Column, Column]:
    """:func:`decode` with the native fast path for well-formed bodies; ``body`` is the JSON text."""
    pattern = schema_pattern(shape)
    slow_value, slow_ok = decode(v, shape)
    if pattern is None:
        return slow_value, slow_ok
    fast = (v.isNotNull() & ~F.coalesce(body.contains("null"), F.lit(True))
            & F.coalesce(F.schema_of_variant(v).rlike(f"^{pattern}$"), F.lit(False)))
    value = F.when(fast, F.try_variant_get(v, "$", spark_type(shape))).otherwise(slow_value)
    return value, F.when(fast, F.lit(True)).otherwise(slow_ok)
