"""Declared tables of the three domains.

Each table is described once -- columns with their Spark types, which ones
are mandatory, defaults, keys, foreign keys and row rules -- and every job
(readers, constraint checks, loaders, key changes) works from these specs.
Parquet does not enforce any of it, so the rules are run as Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Largest value of an unsigned 32-bit integer column (cents in the restaurant).
UINT32_MAX = 4_294_967_295
# Largest key accepted for an unsigned 64-bit key stored in a signed long.
UINT64_KEY_MAX = 2**63 - 1


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = True
    default: object | None = None  # a constant, or "now" / "today" for the clock
    max_chars: int | None = None
    unsigned_max: int | None = None
    labels: tuple[str, ...] | None = None  # enum labels


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"
    on_delete: str = "restrict"  # restrict | cascade | set_null


@dataclass(frozen=True)
class Predicate:
    columns: tuple[str, ...]
    sql: str  # a boolean SQL expression; a null result passes


@dataclass(frozen=True)
class TableSpec:
    name: str
    domain: str
    cols: tuple[Col, ...]
    primary_key: str = "id"
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    predicates: tuple[Predicate, ...] = ()
    collated: bool = False  # strings compare ignoring case and accents
    clustered_by: tuple[tuple[str, ...], ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.cols])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.cols]

    def col(self, name: str) -> Col:
        for c in self.cols:
            if c.name == name:
                return c
        raise KeyError(name)


LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
TS, NTZ, DATE, BOOL, DBL = (T.TimestampType(), T.TimestampNTZType(), T.DateType(),
                            T.BooleanType(), T.DoubleType())

# Enum labels declared by the restaurant schema.
MENU_CATEGORIES = ("APPETIZER", "MAIN", "DESSERT", "DRINK")
RESERVATION_STATUSES = ("BOOKED", "SEATED", "CANCELLED", "COMPLETED")
ORDER_STATUSES = ("OPEN", "PAID", "CANCELLED")

# ---------------------------------------------------------------- restaurant
CUSTOMERS = TableSpec(
    "customers", "restaurant",
    (
        Col("id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("name", STR, max_chars=200),
        Col("phone", STR, max_chars=20),
        Col("email", STR, required=False, max_chars=255),
        Col("created_at", TS, default="now"),
    ),
    collated=True,
)

MENU_ITEMS = TableSpec(
    "menu_items", "restaurant",
    (
        Col("id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("name", STR, max_chars=255),
        Col("category", STR, labels=MENU_CATEGORIES),
        Col("price_cents", LONG, unsigned_max=UINT32_MAX),
        Col("available", BOOL, default=True),
        Col("created_at", TS, default="now"),
    ),
    collated=True,
)

RESERVATIONS = TableSpec(
    "reservations", "restaurant",
    (
        Col("id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("customer_id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("reserved_at", NTZ),
        Col("party_size", INT),
        # a null status means "use the default", so it is not a violation
        Col("status", STR, required=False, default="BOOKED", labels=RESERVATION_STATUSES),
        Col("created_at", TS, default="now"),
    ),
    foreign_keys=(ForeignKey("customer_id", "customers"),),
    collated=True,
    clustered_by=(("customer_id", "reserved_at"),),
)

DINE_ORDERS = TableSpec(
    "dine_orders", "restaurant",
    (
        Col("id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("customer_id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("table_number", INT, required=False),
        Col("status", STR, default="OPEN", labels=ORDER_STATUSES),
        Col("subtotal_cents", LONG, default=0, unsigned_max=UINT32_MAX),
        Col("created_at", TS, default="now"),
    ),
    foreign_keys=(ForeignKey("customer_id", "customers"),),
    collated=True,
    clustered_by=(("customer_id", "created_at"),),
)

ORDER_ITEMS = TableSpec(
    "order_items", "restaurant",
    (
        Col("id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("order_id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("menu_item_id", LONG, unsigned_max=UINT64_KEY_MAX),
        Col("qty", INT),
        Col("unit_price_cents", LONG, unsigned_max=UINT32_MAX),
    ),
    unique=(("order_id", "menu_item_id"),),
    foreign_keys=(
        ForeignKey("order_id", "dine_orders", on_delete="cascade"),
        ForeignKey("menu_item_id", "menu_items"),
    ),
    collated=True,
    clustered_by=(("menu_item_id",),),
)

# ------------------------------------------------------------ student portal
DEPARTMENTS = TableSpec(
    "departments", "student_portal",
    (Col("id", INT), Col("code", STR), Col("name", STR)),
    unique=(("code",),),
)

INSTRUCTORS = TableSpec(
    "instructors", "student_portal",
    (
        Col("id", LONG),
        Col("full_name", STR),
        Col("email", STR, required=False),
        Col("department_id", INT, required=False),
        Col("hired_at", DATE, required=False, default="today"),
    ),
    unique=(("email",),),
    foreign_keys=(ForeignKey("department_id", "departments", on_delete="set_null"),),
)

STUDENTS = TableSpec(
    "students", "student_portal",
    (
        Col("id", LONG),
        Col("student_no", STR),
        Col("full_name", STR),
        Col("email", STR, required=False),
        Col("enrolled_at", DATE, default="today"),
    ),
    unique=(("student_no",), ("email",)),
)

TERMS = TableSpec(
    "terms", "student_portal",
    (Col("id", INT), Col("name", STR), Col("start_date", DATE), Col("end_date", DATE)),
    unique=(("name",),),
    predicates=(Predicate(("start_date", "end_date"), "start_date < end_date"),),
)

COURSES = TableSpec(
    "courses", "student_portal",
    (
        Col("id", LONG),
        Col("department_id", INT),
        Col("code", STR),
        Col("title", STR),
        Col("credit_hours", INT),
    ),
    unique=(("department_id", "code"),),
    foreign_keys=(ForeignKey("department_id", "departments"),),
    predicates=(Predicate(("credit_hours",), "credit_hours BETWEEN 1 AND 6"),),
)

SECTIONS = TableSpec(
    "sections", "student_portal",
    (
        Col("id", LONG),
        Col("course_id", LONG),
        Col("term_id", INT),
        Col("section_code", STR),
        Col("instructor_id", LONG, required=False),
        Col("capacity", INT, default=30),
        Col("schedule", STR, required=False),
        Col("room", STR, required=False),
    ),
    unique=(("course_id", "term_id", "section_code"),),
    foreign_keys=(
        ForeignKey("course_id", "courses"),
        ForeignKey("term_id", "terms"),
        ForeignKey("instructor_id", "instructors", on_delete="set_null"),
    ),
    predicates=(Predicate(("capacity",), "capacity > 0"),),
    clustered_by=(("term_id", "course_id"),),
)

ENROLLMENTS = TableSpec(
    "enrollments", "student_portal",
    (
        Col("id", LONG),
        Col("student_id", LONG),
        Col("section_id", LONG),
        Col("enrolled_on", DATE, default="today"),
        Col("grade", STR, required=False),
    ),
    unique=(("student_id", "section_id"),),
    foreign_keys=(
        ForeignKey("student_id", "students", on_delete="cascade"),
        ForeignKey("section_id", "sections", on_delete="cascade"),
    ),
    clustered_by=(("student_id",), ("section_id",)),
)

# --------------------------------------------------------------- real estate
ADDRESS = T.StructType([
    T.StructField("street", STR), T.StructField("city", STR), T.StructField("state", STR),
    T.StructField("postal_code", STR), T.StructField("country", STR),
])
GEO_POINT = T.StructType([
    T.StructField("type", STR), T.StructField("coordinates", T.ArrayType(DBL)),
])

PROPERTIES_SCHEMA = T.StructType([
    T.StructField("_id", STR), T.StructField("title", STR), T.StructField("description", STR),
    T.StructField("type", STR), T.StructField("status", STR),
    T.StructField("bedrooms", INT), T.StructField("bathrooms", INT),
    T.StructField("area_sqft", INT), T.StructField("price", DBL),
    T.StructField("amenities", T.ArrayType(STR)), T.StructField("images", T.ArrayType(STR)),
    T.StructField("address", ADDRESS), T.StructField("location", GEO_POINT),
    T.StructField("agent_id", STR), T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
])

ESTATE_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_seq", LONG), T.StructField("collection", STR),
    T.StructField("body", STR), T.StructField("received_at", TS),
])

TABLES: dict[str, TableSpec] = {
    t.name: t for t in (
        CUSTOMERS, MENU_ITEMS, RESERVATIONS, DINE_ORDERS, ORDER_ITEMS,
        DEPARTMENTS, INSTRUCTORS, STUDENTS, TERMS, COURSES, SECTIONS, ENROLLMENTS,
    )
}

# Tables shipped with the data; departments and instructors have no rows.
SHIPPED_RELATIONAL = (
    "customers", "menu_items", "reservations", "dine_orders", "order_items",
    "students", "terms", "courses", "sections", "enrollments",
)
RESTAURANT_TABLES = ("customers", "menu_items", "reservations", "dine_orders", "order_items")
STUDENT_PORTAL_TABLES = ("terms", "courses", "students", "sections", "enrollments")

SCHEMAS: dict[str, T.StructType] = {name: spec.schema for name, spec in TABLES.items()}
SCHEMAS["properties"] = PROPERTIES_SCHEMA
SCHEMAS["estate_docs"] = ESTATE_DOCS_SCHEMA
