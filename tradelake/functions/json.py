"""Strict reading of JSON text columns.

A text counts as JSON when it is exactly one complete JSON value with optional
surrounding white space, as a standard JSON decoder reads it: objects, arrays,
strings, numbers, ``true``, ``false``, ``null``, and the bare numbers ``NaN``,
``Infinity`` and ``-Infinity``. Single quotes, truncation and trailing text fail.
If an object repeats a key, its last value counts.

Spark's parser stops after the first value, so the text is wrapped in brackets
with a marker after it and parsed as an array: a valid text gives exactly two
elements, the marker last, and trailing text breaks that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = "end of text"
_STRICT = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_parts(text: Column | str, fields: T.StructType) -> Column:
    """The text parsed once, for ``object_of`` to read.

    Kept in a column of its own, it takes less time than ``json_object``.
    """
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f',{{"{_MARKER}":true}}]'))
    return F.from_json(wrapped, T.ArrayType(T.StructType([*fields.fields, T.StructField(_MARKER, T.BooleanType())])), _STRICT)


def object_of(parts: Column) -> Column:
    """The object in a text parsed by ``json_parts``, as ``json_object`` gives it."""
    return F.when((F.size(parts) == 2) & F.get(parts, F.lit(1))[_MARKER], F.get(parts, F.lit(0)))


def json_object(text: Column | str, fields: T.StructType) -> Column:
    """The given fields of a text that is one JSON object, as a struct; NULL for any other text.

    A field that is missing or has another type than declared is NULL in it. The
    struct has one more field, for internal use.
    """
    return once(json_parts(text, fields), object_of)


def is_json_text(text: Column | str) -> Column:
    """True when the text is one complete JSON value; false otherwise, NULL text included."""
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f',"{_MARKER}"]'))
    parts = F.when(~_col(text).rlike(r"^\s*[+-]?INF\s*$"), F.from_json(wrapped, "array<string>", _STRICT))
    return F.coalesce(once(parts, lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == _MARKER)), F.lit(False))
