"""Jobs over the raw estate documents (one JSON body per row, four collections)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.functions import documents as J
from trestle.functions.columns import add_millis, parse_instant
from trestle.operators import documents as D
from trestle.plans.real_estate import LATEST_LISTINGS_SQL, current_listings
from trestle.session import new_work_dir, run_together
from trestle.sources.readers import read_table

# A viewing is proposed exactly 72 hours after the inquiry.
VIEWING_OFFSET_MS = 72 * 60 * 60 * 1000


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.parsed_documents(read_table(spark, tables_dir, "estate_docs"))


def _rule_report(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    return D.violations(_parsed(spark, tables_dir), (rule,))


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents missing required fields (sub-fields only inside objects)."""
    return _rule_report(spark, tables_dir, D.REQUIRED)


def validate_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies that are not JSON objects (path '$') and fields of the wrong JSON type."""
    return _rule_report(spark, tables_dir, D.TYPES)


def validate_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enum fields whose value is not exactly a listed label."""
    return _rule_report(spark, tables_dir, D.ENUM)


def validate_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and inquiry emails not matching the loose address pattern."""
    return _rule_report(spark, tables_dir, D.PATTERN)


def validate_min_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty user names."""
    return _rule_report(spark, tables_dir, D.MIN_LENGTH)


def validate_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative room counts, area or price."""
    return _rule_report(spark, tables_dir, D.MINIMUM)


def validate_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity and image arrays with non-string elements; coordinates not two numbers."""
    return _rule_report(spark, tables_dir, D.ARRAY)


def validate_geo_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing locations that are not valid GeoJSON points."""
    return _rule_report(spark, tables_dir, D.GEO_POINT)


def validate_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or mistyped sub-fields of listing address and location objects."""
    return _rule_report(spark, tables_dir, D.NESTED)


def assign_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A content-derived id per document, stable across retries and reruns."""
    docs = read_table(spark, tables_dir, "estate_docs")
    return docs.select("doc_seq", J.document_id("collection", "body").alias("_id"))


def check_user_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User documents whose email an earlier user document already held."""
    users = _objects_of(spark, tables_dir, "users", {"email": _text("email")})
    return D.repeated_emails(users.where(F.col("email").isNotNull()))


def parse_document_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``created_at`` and ``scheduled_at`` of every object body, as instants."""
    docs = _parsed(spark, tables_dir).where("is_object")
    v = F.col("v")
    return docs.select(
        "doc_seq",
        parse_instant(J.as_string(J.get(v, "created_at"))).alias("created_at"),
        parse_instant(J.as_string(J.get(v, "scheduled_at"))).alias("scheduled_at"))


def _objects_of(spark: SparkSession, tables_dir: str, collection: str, fields: dict[str, Column],
                first_only: bool = True) -> DataFrame:
    """``doc_seq`` and ``fields`` of a collection's documents that are objects, resent copies left out unless told."""
    raw = read_table(spark, tables_dir, "estate_docs").where(F.col("collection") == collection)
    docs = D.parsed_documents(raw).where("is_object").select("doc_seq", "digest",
                                                             *[c.alias(name) for name, c in fields.items()])
    return (D.first_copies(docs, raw) if first_only else docs).drop("digest")


def _text(field: str) -> Column:
    """A field of the document if it is a string."""
    return J.as_string(J.get(F.col("v"), field))


def viewing_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proposed viewing exactly 72 hours after each inquiry was created."""
    fields = {"property_id": _text("property_id"), "created_at": parse_instant(_text("created_at"))}
    docs = _objects_of(spark, tables_dir, "inquiries", fields, first_only=False)
    docs = docs.where(F.col("property_id").isNotNull() & F.col("created_at").isNotNull())
    return docs.withColumn("proposed_at", add_millis("created_at", VIEWING_OFFSET_MS))


def _listed(df: DataFrame, column: str, ids: Sequence[str] | None) -> DataFrame:
    if ids is not None:
        return df.where(F.col(column).isin(list(ids)))
    # Default: the key of the earliest counted document.
    first = df.agg(F.min_by(column, "doc_seq").alias(column))
    return df.join(first, column, "left_semi").select(*df.columns)


def property_inquiry_timeline(spark: SparkSession, tables_dir: str,
                              property_ids: Sequence[str] | None = None) -> DataFrame:
    """Inquiries about the listed properties, newest first per property.

    Without ``property_ids`` the property of the earliest inquiry is used.
    """
    v = F.col("v")
    docs = _objects_of(spark, tables_dir, "inquiries", {
        "property_id": _text("property_id"), "created_at": parse_instant(_text("created_at")),
        "status": F.try_variant_get(J.get(v, "status"), "$", "string"),
        "email": F.try_variant_get(J.get(v, "email"), "$", "string")})
    docs = docs.where(F.col("property_id").isNotNull() & F.col("created_at").isNotNull())
    return (_listed(docs, "property_id", property_ids)
            .orderBy("property_id", F.desc("created_at"), "doc_seq"))


def agent_schedule(spark: SparkSession, tables_dir: str, key_field: str = "agent_id",
                   ids: Sequence[str] | None = None) -> DataFrame:
    """Viewings of the listed agents (or properties), newest scheduled first.

    Without ``ids`` the key of the earliest appointment is used.
    """
    if key_field not in ("agent_id", "property_id"):
        raise ValueError("key_field must be 'agent_id' or 'property_id'")
    docs = _objects_of(spark, tables_dir, "appointments", {
        "property_id": _text("property_id"), "agent_id": _text("agent_id"),
        "scheduled_at": parse_instant(_text("scheduled_at")),
        "attendee_name": F.try_variant_get(J.get(F.col("v"), "attendee_name"), "$", "string")})
    docs = docs.where(F.col(key_field).isNotNull() & F.col("scheduled_at").isNotNull())
    return (_listed(docs, key_field, ids)
            .orderBy(key_field, F.desc("scheduled_at"), "doc_seq"))


# ----------------------------------------------------------------- loading
def document_verdicts(parsed: DataFrame, seen: DataFrame | None = None,
                      held: DataFrame | None = None) -> DataFrame:
    """One row per doc_seq: doc_seq, collection, digest, _id, accepted, rules.

    Resent copies are skipped (accepted false, _id and rules null).  A first
    copy is accepted when no validation rule reports it and, for users, no
    accepted user with a smaller doc_seq holds the same email.  ``seen``
    (digests) and ``held`` (doc_seq, email of accepted users) carry what
    earlier loads already accepted, for incremental loading.

    Bodies never cross a shuffle: each document is reduced in its own row to its
    key, digest, candidate id, broken rules and (for users) email.  One join finds
    the first copies and one the first holders of emails.
    """
    email = F.when(F.col("is_object") & (F.col("collection") == "users"), J.as_string(J.get(F.col("v"), "email")))
    docs = D.with_failed_rules(parsed).select("doc_seq", "collection", "digest", "doc_id", "failed",
                                              email.alias("email"))
    copies = parsed.groupBy("digest").agg(F.min("doc_seq").alias("first_seq"))
    if seen is not None:
        copies = copies.join(seen.select("digest"), "digest", "left_anti")
    docs = docs.join(copies, "digest", "left").withColumn("first",
                                                          F.coalesce(F.col("doc_seq") == F.col("first_seq"),
                                                                     F.lit(False)))
    users = docs.where(F.col("first") & (F.size("failed") == 0) & F.col("email").isNotNull()).select("doc_seq", "email")
    dup = D.repeated_emails(users, held).select("doc_seq", F.lit(D.USER_EMAIL).alias("repeated"))
    docs = docs.join(dup, "doc_seq", "left")
    first, rules = F.col("first"), F.array_sort(F.array_compact(F.array_append("failed", F.col("repeated"))))
    accepted = first & (F.size(rules) == 0)
    return docs.select(
        "doc_seq", "collection", "digest",
        F.when(accepted, F.col("doc_id")).alias("_id"),
        accepted.alias("accepted"),
        F.when(first, rules).alias("rules"))


def _typed(v, kind: str):
    x = v
    if kind == "string":
        return J.as_string(x)
    if kind == "int":
        return F.when(J.is_int32(x), F.try_variant_get(x, "$", "int"))
    if kind == "double":
        return J.as_double(x)
    if kind == "instant":
        return parse_instant(J.as_string(x))
    if kind == "strings":
        return F.when(J.string_array(x), F.try_variant_get(x, "$", "array<string>"))
    raise ValueError(kind)


# Typed columns written per accepted collection: field -> kind.
TYPED_FIELDS = {
    "users": {"full_name": "string", "email": "string", "phone": "string", "role": "string",
              "created_at": "instant"},
    "properties": {"title": "string", "description": "string", "type": "string",
                   "status": "string", "bedrooms": "int", "bathrooms": "int", "area_sqft": "int",
                   "price": "double", "amenities": "strings", "images": "strings",
                   "agent_id": "string", "created_at": "instant", "updated_at": "instant"},
    "inquiries": {"property_id": "string", "name": "string", "email": "string",
                  "phone": "string", "message": "string", "status": "string",
                  "created_at": "instant"},
    "appointments": {"property_id": "string", "agent_id": "string", "scheduled_at": "instant",
                     "attendee_name": "string", "attendee_phone": "string",
                     "attendee_email": "string", "created_at": "instant"},
}
NESTED_FIELDS = {
    "properties": {
        "address": ["street", "city", "state", "postal_code", "country"],
    },
}


def _undeclared(v: Column, declared: list[str], parent: str = "") -> Column:
    """Undeclared fields of the document or of its object ``parent``, as JSON text; none if that is no object."""
    path, prefix = (f"$.{parent}", f"{parent}.") if parent else ("$", "")
    fields = F.coalesce(F.try_variant_get(v, path, "map<string,variant>"), F.expr("CAST(map() AS map<string,variant>)"))
    others = F.map_filter(fields, lambda k, _: ~k.isin(declared))
    return F.transform_keys(F.transform_values(others, lambda _, value: F.to_json(value)),
                            lambda k, _: F.concat(F.lit(prefix), k))


def typed_collection(accepted: DataFrame, name: str) -> DataFrame:
    """Accepted documents of one collection as typed columns, nested fields kept.

    Undeclared fields are kept in ``extra``, field name to JSON text, so that ``12``
    stays apart from ``"12"``; those inside nested objects under ``parent.field``.
    """
    v = F.col("v")
    cols = [F.col("_id"), F.col("doc_seq")]
    declared = list(TYPED_FIELDS[name])
    for f, kind in TYPED_FIELDS[name].items():
        cols.append(_typed(J.get(v, f), kind).alias(f))
    for parent, fields in NESTED_FIELDS.get(name, {}).items():
        declared.append(parent)
        cols.append(F.struct(*[J.as_string(J.get(v, f"{parent}.{f}")).alias(f)
                               for f in fields]).alias(parent))
    if name == "properties":
        declared.append("location")
        loc = J.get(v, "location")
        cols.append(F.struct(J.as_string(J.get(loc, "type")).alias("type"),
                             J.coordinates(J.get(loc, "coordinates")).alias("coordinates"))
                    .alias("location"))
    nested = dict(NESTED_FIELDS.get(name, {}))
    if name == "properties":
        nested["location"] = ["type", "coordinates"]
    extra = F.map_concat(_undeclared(v, declared),
                         *[_undeclared(v, fields, parent) for parent, fields in nested.items()])
    cols.append(extra.alias("extra"))
    return accepted.where(F.col("collection") == name).select(*cols)


def write_document_load(parsed: DataFrame, verdicts: DataFrame, path: str,
                        mode: str = "errorifexists") -> None:
    """Write accepted documents per collection and the quarantine of rejected ones.

    ``parsed`` comes from ``store_parsed``: each collection's writer reads only its
    own documents, and the quarantine only texts.
    """
    outcomes = verdicts.select("doc_seq", "_id", "accepted", "rules")

    def write_collection(name):
        own = parsed.where(F.col("collection") == name).select("doc_seq", "collection", "v")
        return lambda: typed_collection(own.join(outcomes.where("accepted"), "doc_seq"),
                                        name).write.mode(mode).parquet(f"{path}/{name}")

    def write_rejected():
        rejected = outcomes.where("NOT accepted AND rules IS NOT NULL").select("doc_seq", "rules")
        (parsed.select("doc_seq", "collection", "body").join(rejected, "doc_seq")
         .write.mode(mode).parquet(f"{path}/rejected"))

    run_together(*[write_collection(name) for name in TYPED_FIELDS], write_rejected)


def load_estate_documents(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Validate, id and load raw documents of the four collections.

    The documents are read and parsed once, and stored in parsed form; rules and
    columns come from there.  The verdicts are written next, then every
    collection as a typed table, and rejected documents with their rules.
    """
    path = out_dir or new_work_dir(spark, "load_estate_documents")
    parsed = D.store_parsed(read_table(spark, tables_dir, "estate_docs"), f"{path}/parsed")
    document_verdicts(parsed).write.mode("errorifexists").parquet(f"{path}/verdicts")
    stored = spark.read.parquet(f"{path}/verdicts")
    write_document_load(parsed, stored, path)
    return stored.select("doc_seq", "collection", "_id", "accepted", "rules")


def listing_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inquiries and viewings of every current listing, counted from the documents that load without fault.

    Both kinds are counted per listing before they meet the listings, so neither
    multiplies the other and a much sought listing is one row per task.
    """
    path = out_dir or new_work_dir(spark, "listing_leads")
    load_estate_documents(spark, tables_dir, path)
    no_time = F.lit(None).cast("timestamp")
    inquiries = spark.read.parquet(f"{path}/inquiries").select(
        F.lower("property_id").alias("key"), F.lit(1).alias("inquiry"), F.lit(0).alias("viewing"),
        F.col("created_at").alias("inquired_at"), no_time.alias("viewed_at"))
    viewings = spark.read.parquet(f"{path}/appointments").select(
        F.lower("property_id").alias("key"), F.lit(0).alias("inquiry"), F.lit(1).alias("viewing"),
        no_time.alias("inquired_at"), F.col("scheduled_at").alias("viewed_at"))
    leads = inquiries.unionByName(viewings).groupBy("key").agg(
        F.sum("inquiry").alias("inquiries"), F.sum("viewing").alias("viewings"),
        F.max("inquired_at").alias("last_inquiry_at"), F.min("viewed_at").alias("first_viewing_at"))
    listings = current_listings(spark, tables_dir, ["agent_id", "status"]).withColumn("key", F.lower("_id"))
    return listings.join(leads, "key", "left").select(
        "_id", "agent_id", "status", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                                       for c in ("inquiries", "viewings")],
        "last_inquiry_at", "first_viewing_at")


# ----------------------------------------------------------- incremental
def _state(spark: SparkSession, path: str, schema: str, part: int) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch=-1")
    return spark.read.parquet(path).where(F.col("batch") < part).drop("batch")


def append_documents(spark: SparkSession, batch: DataFrame, out_dir: str, part: int) -> DataFrame:
    """Validate one batch of raw documents against what earlier batches loaded.

    What earlier batches accepted is kept below ``out_dir`` as tables
    partitioned by batch number: content digests of loaded documents (so a
    later resent copy is skipped) and emails of accepted users (so a later
    user with the same email is rejected).  Batch ``part`` reads only the
    state of smaller batch numbers and overwrites its own folders, so
    re-running it gives the same rows.  Returns the batch's verdicts with
    the ids child documents refer to.
    """
    seen = _state(spark, f"{out_dir}/digests", "digest string", part)
    held = _state(spark, f"{out_dir}/emails", "doc_seq bigint, email string", part)
    folder = f"batch={part}"
    parsed = D.store_parsed(batch, f"{out_dir}/parsed/{folder}", "overwrite")
    verdicts = document_verdicts(parsed, seen, held)
    verdicts.write.mode("overwrite").parquet(f"{out_dir}/verdicts/{folder}")
    stored = spark.read.parquet(f"{out_dir}/verdicts/{folder}")
    (stored.where(F.col("rules").isNotNull()).select("digest")
     .write.mode("overwrite").parquet(f"{out_dir}/digests/{folder}"))
    accepted_users = D.user_emails(parsed).join(stored.where("accepted"), "doc_seq", "left_semi")
    accepted_users.write.mode("overwrite").parquet(f"{out_dir}/emails/{folder}")
    write_document_load(parsed, stored, f"{out_dir}/loaded/{folder}", mode="overwrite")
    return stored.select("doc_seq", "collection", "_id", "accepted", "rules")


def insert_documents(spark: SparkSession, docs: DataFrame, store_dir: str, part: int) -> DataFrame:
    """Insert a batch of raw documents (doc_seq, collection, body) into a document store.

    Accepted documents are appended to their typed collections with
    content-derived ids; the returned (doc_seq, collection, _id, accepted,
    rules) rows give child documents the ids to refer to.
    """
    return append_documents(spark, docs.select("doc_seq", "collection", "body"), store_dir, part)


# SQL (DuckDB dialect) stating results over the raw documents.
ASSIGN_DOCUMENT_IDS_SQL = """
SELECT doc_seq, substr(sha256(collection || ':' || body), 1, 24) AS _id FROM estate_docs
"""

_OBJECTS = """
WITH docs AS (SELECT doc_seq, collection, body FROM estate_docs
              WHERE json_valid(body) AND json_type(body) = 'OBJECT')
"""

VALIDATE_PATTERN_SQL = _OBJECTS + r"""
SELECT collection, 'validate_pattern' AS rule, doc_seq, 'email' AS path FROM docs
WHERE collection IN ('users', 'inquiries') AND json_type(body, '$.email') = 'VARCHAR'
  AND NOT regexp_matches(json_extract_string(body, '$.email'), '^.+@.+\..+$')
"""

VALIDATE_MIN_LENGTH_SQL = _OBJECTS + """
SELECT collection, 'validate_min_length' AS rule, doc_seq, 'full_name' AS path FROM docs
WHERE collection = 'users' AND json_type(body, '$.full_name') = 'VARCHAR'
  AND length(json_extract_string(body, '$.full_name')) < 1
"""

VALIDATE_ENUM_SQL = _OBJECTS + """
, fields AS (
  SELECT doc_seq, collection, 'role' AS path, body -> '$.role' AS v FROM docs WHERE collection = 'users'
  UNION ALL SELECT doc_seq, collection, 'type', body -> '$.type' FROM docs WHERE collection = 'properties'
  UNION ALL SELECT doc_seq, collection, 'status', body -> '$.status' FROM docs WHERE collection = 'properties'
  UNION ALL SELECT doc_seq, collection, 'location.type', body -> '$.location.type' FROM docs
    WHERE collection = 'properties' AND json_type(body, '$.location') = 'OBJECT'
  UNION ALL SELECT doc_seq, collection, 'status', body -> '$.status' FROM docs WHERE collection = 'inquiries')
SELECT collection, 'validate_enum' AS rule, doc_seq, path FROM fields
WHERE v IS NOT NULL AND NOT coalesce(json_type(v) = 'VARCHAR' AND (
  (path = 'role' AND v ->> '$' IN ('AGENT', 'CLIENT', 'ADMIN'))
  OR (path = 'type' AND v ->> '$' IN ('HOUSE', 'APARTMENT', 'LAND', 'COMMERCIAL'))
  OR (path = 'status' AND collection = 'properties' AND v ->> '$' IN ('FOR_SALE', 'SOLD', 'FOR_RENT', 'RENTED'))
  OR (path = 'location.type' AND v ->> '$' = 'Point')
  OR (path = 'status' AND collection = 'inquiries' AND v ->> '$' IN ('NEW', 'CONTACTED', 'CLOSED'))), false)
"""

VALIDATE_MINIMUM_SQL = _OBJECTS + """
, fields AS (
  SELECT doc_seq, collection, f AS path, json_type(body, '$.' || f) AS t,
         TRY_CAST(json_extract_string(body, '$.' || f) AS DOUBLE) AS x
  FROM docs, (VALUES ('bedrooms'), ('bathrooms'), ('area_sqft'), ('price')) AS p(f)
  WHERE collection = 'properties')
SELECT collection, 'validate_minimum' AS rule, doc_seq, path FROM fields
WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND (x < 0 OR isnan(x))
"""

CHECK_USER_EMAIL_SQL = _OBJECTS + """
, firsts AS (SELECT min(doc_seq) AS doc_seq FROM docs GROUP BY collection, body),
users AS (SELECT d.doc_seq, json_extract_string(d.body, '$.email') AS email FROM docs d
          JOIN firsts f ON f.doc_seq = d.doc_seq
          WHERE d.collection = 'users' AND json_type(d.body, '$.email') = 'VARCHAR'),
held AS (SELECT email, min(doc_seq) AS first_doc_seq FROM users GROUP BY email)
SELECT u.doc_seq, u.email, h.first_doc_seq FROM users u JOIN held h USING (email)
WHERE u.doc_seq > h.first_doc_seq
"""

_INSTANT = r"""CASE WHEN json_type(body, '$.{f}') = 'VARCHAR' AND regexp_matches(
    json_extract_string(body, '$.{f}'),
    '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?(Z|[+-]\d{{2}}(:?\d{{2}})?)$')
  THEN TRY_CAST(json_extract_string(body, '$.{f}') AS TIMESTAMPTZ) END"""

PARSE_DOCUMENT_TIMES_SQL = _OBJECTS + f"""
SELECT doc_seq, {_INSTANT.format(f='created_at')} AS created_at,
       {_INSTANT.format(f='scheduled_at')} AS scheduled_at
FROM docs
"""

VIEWING_OFFSETS_SQL = _OBJECTS + f"""
, q AS (SELECT doc_seq, json_extract_string(body, '$.property_id') AS property_id,
               {_INSTANT.format(f='created_at')} AS created_at
        FROM docs WHERE collection = 'inquiries' AND json_type(body, '$.property_id') = 'VARCHAR')
SELECT doc_seq, property_id, created_at, created_at + INTERVAL 72 HOUR AS proposed_at
FROM q WHERE created_at IS NOT NULL
"""

VALIDATE_REQUIRED_SQL = _OBJECTS + """
, required AS (
  SELECT * FROM (VALUES
    ('users', 'full_name'), ('users', 'email'), ('users', 'role'), ('users', 'created_at'),
    ('properties', 'title'), ('properties', 'type'), ('properties', 'status'), ('properties', 'price'),
    ('properties', 'location'), ('properties', 'address'), ('properties', 'agent_id'),
    ('properties', 'created_at'),
    ('inquiries', 'property_id'), ('inquiries', 'name'), ('inquiries', 'email'),
    ('inquiries', 'message'), ('inquiries', 'created_at'), ('inquiries', 'status'),
    ('appointments', 'property_id'), ('appointments', 'agent_id'), ('appointments', 'scheduled_at'),
    ('appointments', 'attendee_name'), ('appointments', 'created_at')) AS r(collection, path)),
nested AS (
  SELECT * FROM (VALUES ('address', 'street'), ('address', 'city'), ('address', 'state'),
    ('address', 'country'), ('location', 'type'), ('location', 'coordinates')) AS n(parent, field))
SELECT d.collection, 'validate_required' AS rule, d.doc_seq, r.path FROM docs d
JOIN required r USING (collection) WHERE json_type(d.body, '$.' || r.path) IS NULL
UNION ALL
SELECT d.collection, 'validate_required', d.doc_seq, n.parent || '.' || n.field FROM docs d, nested n
WHERE d.collection = 'properties' AND json_type(d.body, '$.' || n.parent) = 'OBJECT'
  AND json_type(d.body, '$.' || n.parent || '.' || n.field) IS NULL
"""

VALIDATE_NESTED_SQL = _OBJECTS + """
, fields AS (
  SELECT * FROM (VALUES ('address', 'street', 'string'), ('address', 'city', 'string'),
    ('address', 'state', 'string'), ('address', 'country', 'string'),
    ('address', 'postal_code', 'string|null'), ('location', 'type', 'present'),
    ('location', 'coordinates', 'present')) AS f(parent, field, kind))
SELECT d.collection, 'validate_nested' AS rule, d.doc_seq, f.parent || '.' || f.field AS path
FROM docs d, fields f
WHERE d.collection = 'properties' AND json_type(d.body, '$.' || f.parent) = 'OBJECT'
  AND CASE f.kind
        WHEN 'string' THEN coalesce(json_type(d.body, '$.' || f.parent || '.' || f.field) <> 'VARCHAR', true)
        WHEN 'string|null' THEN json_type(d.body, '$.' || f.parent || '.' || f.field) NOT IN ('VARCHAR', 'NULL')
        ELSE json_type(d.body, '$.' || f.parent || '.' || f.field) IS NULL END
"""

VALIDATE_GEO_POINT_SQL = _OBJECTS + """
, loc AS (
  SELECT doc_seq, collection, json_type(body, '$.location') AS t,
         json_extract_string(body, '$.location.type') AS ptype,
         json_type(body, '$.location.type') AS ptype_t,
         json_type(body, '$.location.coordinates') AS ct,
         json_array_length(body, '$.location.coordinates') AS n,
         json_type(body, '$.location.coordinates[0]') AS t0,
         json_type(body, '$.location.coordinates[1]') AS t1,
         TRY_CAST(json_extract_string(body, '$.location.coordinates[0]') AS DOUBLE) AS lon,
         TRY_CAST(json_extract_string(body, '$.location.coordinates[1]') AS DOUBLE) AS lat
  FROM docs WHERE collection = 'properties')
SELECT collection, 'validate_geo_point' AS rule, doc_seq, 'location' AS path FROM loc
WHERE t IS NOT NULL AND NOT coalesce(
  t = 'OBJECT' AND ptype_t = 'VARCHAR' AND ptype = 'Point' AND ct = 'ARRAY' AND n = 2
  AND t0 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND t1 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false)
"""

VALIDATE_TYPES_SQL = r"""
WITH raw0 AS (SELECT doc_seq, collection, body,
                     CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
              FROM estate_docs),
raw AS (SELECT doc_seq, collection, is_obj, CASE WHEN is_obj THEN body END AS body FROM raw0),
fields AS (
  SELECT * FROM (VALUES
    ('users', 'full_name', 'string'), ('users', 'email', 'string'), ('users', 'phone', 'string'),
    ('users', 'created_at', 'date'),
    ('properties', 'title', 'string'), ('properties', 'description', 'string'),
    ('properties', 'bedrooms', 'int|null'), ('properties', 'bathrooms', 'int|null'),
    ('properties', 'area_sqft', 'int|null'), ('properties', 'price', 'number'),
    ('properties', 'address', 'object'), ('properties', 'location', 'object'),
    ('properties', 'agent_id', 'objectId'), ('properties', 'created_at', 'date'),
    ('properties', 'updated_at', 'date|null'),
    ('properties', 'address.street', 'string'), ('properties', 'address.city', 'string'),
    ('properties', 'address.state', 'string'), ('properties', 'address.country', 'string'),
    ('properties', 'address.postal_code', 'string|null'),
    ('inquiries', 'property_id', 'objectId'), ('inquiries', 'name', 'string'),
    ('inquiries', 'email', 'string'), ('inquiries', 'phone', 'string|null'),
    ('inquiries', 'message', 'string'), ('inquiries', 'created_at', 'date'),
    ('appointments', 'property_id', 'objectId'), ('appointments', 'agent_id', 'objectId'),
    ('appointments', 'scheduled_at', 'date'), ('appointments', 'attendee_name', 'string'),
    ('appointments', 'attendee_phone', 'string|null'),
    ('appointments', 'attendee_email', 'string|null'), ('appointments', 'created_at', 'date'))
    AS f(collection, path, kind)),
vals AS (
  SELECT r.doc_seq, r.collection, f.path, f.kind, json_type(r.body, '$.' || f.path) AS t,
         json_extract_string(r.body, '$.' || f.path) AS s,
         CASE WHEN strpos(f.path, '.') > 0
              THEN json_type(r.body, '$.' || split_part(f.path, '.', 1)) = 'OBJECT' ELSE true END AS parent_ok
  FROM raw r JOIN fields f USING (collection) WHERE r.is_obj),
bad AS (
  SELECT * FROM vals WHERE parent_ok AND t IS NOT NULL AND NOT (
    (kind LIKE '%|null' AND t = 'NULL')
    OR (kind LIKE 'string%' AND t = 'VARCHAR')
    OR (kind LIKE 'int%' AND t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s AS BIGINT) BETWEEN -2147483648 AND 2147483647)
    OR (kind = 'number' AND t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
    OR (kind = 'object' AND t = 'OBJECT')
    OR (kind = 'objectId' AND t = 'VARCHAR' AND regexp_full_match(s, '[0-9a-fA-F]{24}'))
    OR (kind LIKE 'date%' AND t = 'VARCHAR'
        AND regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
        AND TRY_CAST(s AS TIMESTAMPTZ) IS NOT NULL)))
SELECT collection, 'validate_types' AS rule, doc_seq, '$' AS path FROM raw WHERE NOT coalesce(is_obj, false)
UNION ALL
SELECT collection, 'validate_types', doc_seq, path FROM bad
"""

VALIDATE_ARRAY_SQL = _OBJECTS + """
, props AS (SELECT doc_seq, collection, body FROM docs WHERE collection = 'properties'),
arrays AS (
  SELECT doc_seq, collection, 'amenities' AS path, json_type(body, '$.amenities') AS t,
         CASE WHEN json_type(body, '$.amenities') = 'ARRAY'
              THEN list_bool_and(list_transform(json_extract(body, '$.amenities[*]'),
                                                lambda x: coalesce(json_type(x) = 'VARCHAR', false)))
         END AS all_strings
  FROM props
  UNION ALL
  SELECT doc_seq, collection, 'images', json_type(body, '$.images'),
         CASE WHEN json_type(body, '$.images') = 'ARRAY'
              THEN list_bool_and(list_transform(json_extract(body, '$.images[*]'),
                                                lambda x: coalesce(json_type(x) = 'VARCHAR', false)))
         END
  FROM props),
coords AS (
  SELECT doc_seq, collection, json_type(body, '$.location.coordinates') AS t,
         json_array_length(body, '$.location.coordinates') AS n,
         json_type(body, '$.location.coordinates[0]') AS t0,
         json_type(body, '$.location.coordinates[1]') AS t1
  FROM props WHERE json_type(body, '$.location') = 'OBJECT')
SELECT collection, 'validate_array' AS rule, doc_seq, path FROM arrays
WHERE t IS NOT NULL AND t <> 'NULL' AND NOT coalesce(t = 'ARRAY' AND coalesce(all_strings, true), false)
UNION ALL
SELECT collection, 'validate_array', doc_seq, 'location.coordinates' FROM coords
WHERE t IS NOT NULL AND NOT coalesce(t = 'ARRAY' AND n = 2
  AND t0 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND t1 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
"""

PROPERTY_INQUIRY_TIMELINE_SQL = _OBJECTS + f"""
, firsts AS (SELECT min(doc_seq) AS doc_seq FROM docs GROUP BY collection, body),
q AS (SELECT d.doc_seq, json_extract_string(d.body, '$.property_id') AS property_id,
             {_INSTANT.format(f='created_at')} AS created_at,
             json_extract_string(d.body, '$.status') AS status,
             json_extract_string(d.body, '$.email') AS email
      FROM docs d JOIN firsts f ON f.doc_seq = d.doc_seq
      WHERE d.collection = 'inquiries' AND json_type(d.body, '$.property_id') = 'VARCHAR'),
counted AS (SELECT * FROM q WHERE created_at IS NOT NULL)
SELECT * FROM counted
WHERE property_id = (SELECT property_id FROM counted ORDER BY doc_seq LIMIT 1)
ORDER BY property_id, created_at DESC, doc_seq
"""

AGENT_SCHEDULE_SQL = _OBJECTS + f"""
, firsts AS (SELECT min(doc_seq) AS doc_seq FROM docs GROUP BY collection, body),
a AS (SELECT d.doc_seq, json_extract_string(d.body, '$.property_id') AS property_id,
             json_extract_string(d.body, '$.agent_id') AS agent_id,
             {_INSTANT.format(f='scheduled_at')} AS scheduled_at,
             json_extract_string(d.body, '$.attendee_name') AS attendee_name
      FROM docs d JOIN firsts f ON f.doc_seq = d.doc_seq
      WHERE d.collection = 'appointments' AND json_type(d.body, '$.agent_id') = 'VARCHAR'),
counted AS (SELECT * FROM a WHERE scheduled_at IS NOT NULL)
SELECT * FROM counted
WHERE agent_id = (SELECT agent_id FROM counted ORDER BY doc_seq LIMIT 1)
ORDER BY agent_id, scheduled_at DESC, doc_seq
"""

_VALIDATOR_SQL = (VALIDATE_REQUIRED_SQL, VALIDATE_TYPES_SQL, VALIDATE_ENUM_SQL, VALIDATE_PATTERN_SQL,
                  VALIDATE_MIN_LENGTH_SQL, VALIDATE_MINIMUM_SQL, VALIDATE_ARRAY_SQL,
                  VALIDATE_GEO_POINT_SQL, VALIDATE_NESTED_SQL)

LOAD_ESTATE_DOCUMENTS_SQL = """
WITH failing AS (
  SELECT doc_seq, list_sort(list_distinct(list(rule))) AS rules FROM (
""" + "\n    UNION ALL\n".join(f"    SELECT doc_seq, rule FROM ({q})" for q in _VALIDATOR_SQL) + """
  ) GROUP BY doc_seq),
firsts AS (SELECT min(doc_seq) AS doc_seq FROM estate_docs GROUP BY collection, body),
base AS (
  SELECT e.doc_seq, e.collection, e.body, f.doc_seq IS NOT NULL AS is_first,
         coalesce(x.rules, []::VARCHAR[]) AS rules
  FROM estate_docs e LEFT JOIN firsts f ON f.doc_seq = e.doc_seq
  LEFT JOIN failing x ON x.doc_seq = e.doc_seq),
valid_users AS (
  SELECT doc_seq, json_extract_string(body, '$.email') AS email FROM base
  WHERE is_first AND len(rules) = 0 AND collection = 'users'
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.email') = 'VARCHAR'),
dup AS (
  SELECT u.doc_seq FROM valid_users u
  JOIN (SELECT email, min(doc_seq) AS first_seq FROM valid_users GROUP BY email) h USING (email)
  WHERE u.doc_seq > h.first_seq),
verdicts AS (
  SELECT b.doc_seq, b.collection, b.body, b.is_first,
         CASE WHEN d.doc_seq IS NOT NULL THEN list_sort(list_append(b.rules, 'check_user_email'))
              ELSE b.rules END AS rules
  FROM base b LEFT JOIN dup d ON d.doc_seq = b.doc_seq)
SELECT doc_seq, collection,
       CASE WHEN is_first AND len(rules) = 0 THEN substr(sha256(collection || ':' || body), 1, 24) END AS _id,
       is_first AND len(rules) = 0 AS accepted,
       CASE WHEN is_first THEN rules END AS rules
FROM verdicts
"""

LISTING_LEADS_SQL = f"""
WITH loaded AS ({LOAD_ESTATE_DOCUMENTS_SQL}),
docs AS (SELECT d.collection, lower(d.body::JSON ->> 'property_id') AS key,
                TRY_CAST(d.body::JSON ->> 'created_at' AS TIMESTAMPTZ) AS created,
                TRY_CAST(d.body::JSON ->> 'scheduled_at' AS TIMESTAMPTZ) AS scheduled
         FROM estate_docs d JOIN loaded l USING (doc_seq)
         WHERE l.accepted AND d.collection IN ('inquiries', 'appointments')),
listings AS ({LATEST_LISTINGS_SQL.replace("SELECT _id, title, status, price, updated_at", "SELECT _id, agent_id, status")})
SELECT c._id, any_value(c.agent_id), any_value(c.status),
       count(*) FILTER (d.collection = 'inquiries'), count(*) FILTER (d.collection = 'appointments'),
       max(created) FILTER (d.collection = 'inquiries'), min(scheduled) FILTER (d.collection = 'appointments')
FROM listings c LEFT JOIN docs d ON d.key = lower(c._id) GROUP BY c._id
"""
