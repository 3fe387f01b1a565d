"""Column expressions over parsed JSON documents (Spark's VARIANT type).

Bodies are parsed once with ``try_parse_json``.  A VARIANT keeps what JSON
text says and typed columns lose: an absent field (SQL null) differs from a
JSON ``null`` (a variant null), ``12`` differs from ``"12"``, and ``2.5``
differs from ``2``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trestle.functions.columns import parse_instant

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
OBJECT_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)|FLOAT|DOUBLE)$"


def parse(body: str | Column) -> Column:
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def get(v: Column, path: str) -> Column:
    """The sub-document at a dotted ``path`` (SQL null when absent)."""
    return F.try_variant_get(v, "$." + path, "variant")


def jtype(x: Column) -> Column:
    """The JSON-level type name of a variant (``'VOID'`` for JSON null)."""
    return F.schema_of_variant(x)


def present(x: Column) -> Column:
    return x.isNotNull()


def is_null(x: Column) -> Column:
    return F.is_variant_null(x)


def is_object(x: Column) -> Column:
    return F.coalesce(jtype(x).startswith("OBJECT"), F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(jtype(x).startswith("ARRAY"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(jtype(x) == "STRING", F.lit(False))


def is_number(x: Column) -> Column:
    return F.coalesce(jtype(x).rlike(_NUMERIC), F.lit(False))


def as_string(x: Column) -> Column:
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def as_double(x: Column) -> Column:
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def is_int32(x: Column) -> Column:
    value = F.try_variant_get(x, "$", "bigint")
    return F.coalesce(jtype(x).rlike(_INTEGRAL) & value.between(INT32_MIN, INT32_MAX), F.lit(False))


def is_date(x: Column) -> Column:
    return F.coalesce(is_string(x) & parse_instant(as_string(x)).isNotNull(), F.lit(False))


def is_object_id(x: Column) -> Column:
    return F.coalesce(is_string(x) & as_string(x).rlike(OBJECT_ID_PATTERN), F.lit(False))


def has_kind(x: Column, kind: str) -> Column:
    """Whether a present value matches a declared kind (see ``sources.collections``)."""
    nullable = kind.endswith("|null")
    base = kind.split("|")[0]
    check = {
        "string": is_string, "int": is_int32, "number": is_number, "date": is_date,
        "objectId": is_object_id, "object": is_object, "array": is_array,
    }[base](x)
    return (check | is_null(x)) if nullable else check


def string_array(x: Column) -> Column:
    """An array whose elements are all strings (a null element fails)."""
    elems = F.try_variant_get(x, "$", "array<variant>")
    return F.coalesce(is_array(x) & F.forall(elems, lambda e: F.coalesce(is_string(e), F.lit(False))),
                      F.lit(False))


def coordinates(x: Column) -> Column:
    """The coordinates array as doubles when it holds exactly two numbers, else null."""
    elems = F.try_variant_get(x, "$", "array<variant>")
    ok = is_array(x) & (F.size(elems) == 2) & F.forall(
        elems, lambda e: F.coalesce(is_number(e), F.lit(False)))
    return F.when(F.coalesce(ok, F.lit(False)), F.transform(elems, as_double))


def document_id(collection: str | Column, body: str | Column) -> Column:
    """First 24 hex digits of SHA-256 over ``collection + ':' + body`` (UTF-8).

    The id depends only on the document's content, so task retries, reruns
    and resent copies all produce the same id.
    """
    c = F.col(collection) if isinstance(collection, str) else collection
    b = F.col(body) if isinstance(body, str) else body
    return F.substring(F.sha2(F.concat(c, F.lit(":"), b), 256), 1, 24)
