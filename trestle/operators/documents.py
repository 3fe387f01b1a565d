"""Validation of raw JSON documents against the declared collections.

All rules of all collections are evaluated in one projection over the
parsed documents: each rule is a boolean column guarded by the document's
collection, and the failing ones are collected into an array of
(rule, path) structs and exploded.  A rule on an absent optional field
passes; JSON null is a value, distinct from absent; sub-fields are checked
only when their parent is an object; bodies that are not JSON objects are
reported once, by the type rule at path ``$``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.functions import documents as J
from trestle.functions.columns import parse_instant
from trestle.sources.collections import COLLECTIONS, CollectionSpec

REQUIRED = "validate_required"
TYPES = "validate_types"
ENUM = "validate_enum"
PATTERN = "validate_pattern"
MIN_LENGTH = "validate_min_length"
MINIMUM = "validate_minimum"
ARRAY = "validate_array"
GEO_POINT = "validate_geo_point"
NESTED = "validate_nested"
USER_EMAIL = "check_user_email"

VALIDATION_RULES = (REQUIRED, TYPES, ENUM, PATTERN, MIN_LENGTH, MINIMUM, ARRAY, GEO_POINT, NESTED)


def _name(path: str) -> str:
    return path.replace(".", "__")


class Fields:
    """Per-path facts about a document, read from precomputed columns.

    Every path the rules mention is extracted once from the VARIANT (its
    JSON type name, and its value as text, number or integer when it is
    one), so the rule projection compares plain columns instead of walking
    each document again for every rule.
    """

    def jtype(self, p: str) -> Column:
        return F.col(f"t__{_name(p)}")

    def present(self, p: str) -> Column:
        return self.jtype(p).isNotNull()

    def is_null(self, p: str) -> Column:
        return F.coalesce(self.jtype(p) == "VOID", F.lit(False))

    def is_object(self, p: str) -> Column:
        return F.coalesce(self.jtype(p).startswith("OBJECT"), F.lit(False))

    def string(self, p: str) -> Column:
        return F.col(f"s__{_name(p)}")

    def number(self, p: str) -> Column:
        return F.col(f"n__{_name(p)}")

    def integer(self, p: str) -> Column:
        return F.col(f"i__{_name(p)}")

    def has_kind(self, p: str, kind: str) -> Column:
        base = kind.split("|")[0]
        s = self.string(p)
        check = {
            "string": s.isNotNull(),
            "int": F.coalesce(self.integer(p).between(J.INT32_MIN, J.INT32_MAX), F.lit(False)),
            "number": self.number(p).isNotNull(),
            "date": F.coalesce(parse_instant(s).isNotNull(), F.lit(False)),
            "objectId": F.coalesce(s.rlike(J.OBJECT_ID_PATTERN), F.lit(False)),
            "object": self.is_object(p),
        }[base]
        return (check | self.is_null(p)) if kind.endswith("|null") else check

    def parent_is_object(self, p: str) -> Column:
        parts = p.split(".")
        return F.lit(True) if len(parts) == 1 else self.is_object(".".join(parts[:-1]))


def _rule_paths(spec: CollectionSpec) -> set[str]:
    paths = set(spec.required) | set(spec.types) | set(spec.enums) | set(spec.patterns)
    paths |= set(spec.min_length) | set(spec.minimum) | set(spec.string_arrays)
    for parent, fields in spec.nested_required.items():
        paths |= {parent} | {f"{parent}.{f}" for f in fields}
    for parent, fields in spec.nested_types.items():
        paths |= {parent} | {f"{parent}.{f}" for f in fields}
    for f in spec.geo_points:
        paths |= {f, f"{f}.type", f"{f}.coordinates"}
    return paths


def extract_fields(parsed: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Add the per-path columns ``Fields`` reads, for every path the collection's rules use."""
    v = F.col("v")
    paths = sorted(_rule_paths(spec))
    arrays = sorted(spec.string_arrays)
    points = sorted(spec.geo_points)
    cols = []
    for p in paths:
        x = J.get(v, p)
        t = J.jtype(x)
        n = _name(p)
        cols += [
            t.alias(f"t__{n}"),
            F.when(t == "STRING", F.try_variant_get(x, "$", "string")).alias(f"s__{n}"),
            F.when(J.is_number(x), F.try_variant_get(x, "$", "double")).alias(f"n__{n}"),
            F.when(t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"),
                   F.try_variant_get(x, "$", "bigint")).alias(f"i__{n}"),
        ]
    for p in arrays:
        cols.append(J.string_array(J.get(v, p)).alias(f"sa__{_name(p)}"))
    for p in points:
        cols.append(J.coordinates(J.get(v, f"{p}.coordinates")).alias(f"xy__{_name(p)}"))
    return parsed.select("*", *cols)


def collection_rules(spec: CollectionSpec) -> list[tuple[str, str, Column]]:
    """(rule, path, failing) for every declared rule of one collection."""
    x = Fields()
    out: list[tuple[str, str, Column]] = []
    for f in spec.required:
        out.append((REQUIRED, f, ~x.present(f)))
    for parent, fields in spec.nested_required.items():
        for f in fields:
            path = f"{parent}.{f}"
            missing = x.is_object(parent) & ~x.present(path)
            out.append((REQUIRED, path, missing))
            out.append((NESTED, path, missing))
    for f, kind in spec.types.items():
        out.append((TYPES, f, x.present(f) & ~x.has_kind(f, kind)))
    for parent, fields in spec.nested_types.items():
        for f, kind in fields.items():
            path = f"{parent}.{f}"
            bad = x.is_object(parent) & x.present(path) & ~x.has_kind(path, kind)
            out.append((TYPES, path, bad))
            out.append((NESTED, path, bad))
    for f, labels in spec.enums.items():
        ok = F.coalesce(x.string(f).isin(list(labels)), F.lit(False))
        out.append((ENUM, f, x.parent_is_object(f) & x.present(f) & ~ok))
    for f, pattern in spec.patterns.items():
        s = x.string(f)
        out.append((PATTERN, f, s.isNotNull() & ~s.rlike(pattern)))
    for f, n in spec.min_length.items():
        s = x.string(f)
        out.append((MIN_LENGTH, f, s.isNotNull() & (F.char_length(s) < n)))
    for f, low in spec.minimum.items():
        d = x.number(f)
        out.append((MINIMUM, f, d.isNotNull() & (F.isnan(d) | (d < low))))
    for f in spec.string_arrays:
        out.append((ARRAY, f, x.present(f) & ~x.is_null(f) & ~F.col(f"sa__{_name(f)}")))
    for f in spec.geo_points:
        coords = F.col(f"xy__{_name(f)}")
        lon, lat = F.get(coords, 0), F.get(coords, 1)
        out.append((ARRAY, f"{f}.coordinates",
                    x.is_object(f) & x.present(f"{f}.coordinates") & coords.isNull()))
        ok = F.coalesce(x.is_object(f) & (x.string(f"{f}.type") == "Point") & coords.isNotNull()
                        & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))
        out.append((GEO_POINT, f, x.present(f) & ~ok))
    return out


def parsed_documents(raw: DataFrame) -> DataFrame:
    """(doc_seq, collection, body, digest, doc_id, v, is_object): each body parsed exactly once.

    The parsed body comes out of an ``explode`` of one element.  Filters on it stay
    above that step; below it, Spark would parse the body once more for them.
    Whether the body is an object is read from its first non-blank character
    once parsing succeeded, which avoids describing the schema of every
    (possibly very long) document.
    """
    return raw.select(
        "doc_seq", "collection", "body", content_digest().alias("digest"), J.document_id("collection", "body").alias("doc_id"),
        F.explode(F.array(J.parse("body"))).alias("v")).withColumn(
        "is_object", F.col("v").isNotNull() & F.col("body").rlike(r"^\s*\{"))


def store_parsed(raw: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the parsed documents by collection and read them back, so that no later step parses or reads others' bodies."""
    parsed = parsed_documents(raw)
    parsed.write.mode(mode).partitionBy("collection").parquet(path)
    return raw.sparkSession.read.schema(parsed.schema).parquet(path)


def violations(parsed: DataFrame, rules: tuple[str, ...] = VALIDATION_RULES) -> DataFrame:
    """(collection, rule, doc_seq, path) for every failing rule of every document.

    Only the ``rules`` asked for are built into the projection.
    """
    frames = []
    if TYPES in rules:
        frames.append(parsed.where(~F.col("is_object")).select(
            "collection", F.lit(TYPES).alias("rule"), "doc_seq", F.lit("$").alias("path")))
    for name, spec in COLLECTIONS.items():
        hits = [F.when(F.coalesce(bad, F.lit(False)),
                       F.struct(F.lit(rule).alias("rule"), F.lit(path).alias("path")))
                for rule, path, bad in collection_rules(spec) if rule in rules]
        if not hits:
            continue
        # Each collection is filtered before its fields are extracted, so a
        # document is only examined for the paths its own collection declares.
        docs = parsed.where((F.col("collection") == name) & F.col("is_object"))
        found = F.array_compact(F.array(*hits))
        frames.append(extract_fields(docs, spec)
                      .select("collection", F.explode(found).alias("x"), "doc_seq")
                      .select("collection", "x.rule", "doc_seq", "x.path"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def content_digest() -> Column:
    """Digest of (collection, body): equal for resent copies, short to shuffle."""
    return F.sha2(F.concat_ws("\u0000", "collection", "body"), 256)


def with_failed_rules(parsed: DataFrame) -> DataFrame:
    """``parsed`` with ``failed``: the names of the rules each document breaks.

    A document belongs to one collection, so its rules are found in its own row and
    nothing is grouped or joined.
    """
    known = F.coalesce(F.col("collection").isin(list(COLLECTIONS)), F.lit(False))
    frames = [parsed.where(~F.col("is_object")).withColumn("failed", F.array(F.lit(TYPES))),
              parsed.where(F.col("is_object") & ~known).withColumn("failed", F.array().cast("array<string>"))]
    for name, spec in COLLECTIONS.items():
        broken = [F.when(F.coalesce(bad, F.lit(False)), F.lit(rule)) for rule, _, bad in collection_rules(spec)]
        own = extract_fields(parsed.where(F.col("is_object") & (F.col("collection") == name)), spec)
        frames.append(own.select(*parsed.columns, F.array_distinct(F.array_compact(F.array(*broken))).alias("failed")))
    return reduce(DataFrame.unionByName, frames)


def first_copies(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """The ``rows`` (with ``digest, doc_seq``) that are no resent copies: the earliest doc_seq per (collection, body).

    The copies are counted over the ``raw`` documents by digest, without parsing
    them, so only the fields that ``rows`` carries cross the shuffle; a body
    repeated many times collapses in the partial aggregate.
    """
    first = raw.groupBy(content_digest().alias("digest")).agg(F.min("doc_seq").alias("doc_seq"))
    return rows.join(first, ["digest", "doc_seq"], "left_semi")


def user_emails(parsed: DataFrame) -> DataFrame:
    """(doc_seq, email) of user documents that are objects with a string email."""
    users = parsed.where((F.col("collection") == "users") & F.col("is_object"))
    return users.select("doc_seq", J.as_string(J.get(F.col("v"), "email")).alias("email")) \
        .where(F.col("email").isNotNull())


def repeated_emails(users: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Users whose email was held by a user with a smaller doc_seq.

    The first holder per email is a grouped minimum (partial aggregation,
    so one very common email does not overload a task), joined back.
    ``held`` (doc_seq, email) lists earlier holders kept from before.
    """
    holders = users if held is None else users.unionByName(held.select("doc_seq", "email"))
    first = holders.groupBy("email").agg(F.min("doc_seq").alias("first_doc_seq"))
    return (users.join(first, "email").where(F.col("doc_seq") > F.col("first_doc_seq"))
            .select("doc_seq", "email", "first_doc_seq"))
