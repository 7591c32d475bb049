"""Schemas for the five relational tables, three document collections and four call logs.

All constraints enforced by the jobs (types, lengths, defaults, checks, keys) are defined here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from billwright.functions.text import collated

ID = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
QUANTITY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
AMOUNT = DecimalType(12, 2)
AMOUNT_SUM = DecimalType(22, 2)

# Allowed values of `phone_type` in the relational phones table.
PHONE_TYPES = ["M", "F", "T", "O"]


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `check` works like a SQL CHECK constraint: it fails only when it evaluates to false. `elements`
    lists the fields that each element of an array is validated against.
    """

    name: str
    type: DataType
    nullable: bool = False
    max_length: int | None = None
    default: int | None = None
    check: Callable[[Column], Column] | None = None
    elements: tuple[Field, ...] = ()

    @property
    def offered_type(self) -> DataType:
        """The input type in relational calls and staged rows, where booleans arrive as 0/1."""
        return INT if self.type == BOOLEAN else self.type


def build_struct_type(*fields: Field) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and primary key of a table, collection or log."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        return build_struct_type(*self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id(self) -> str:
        return self.key[0]

    @property
    def key_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name in self.key]

    @property
    def attributes(self) -> list[Field]:
        return [field for field in self.fields if field.name not in self.key]


CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", ID),
        Field("first_name", TEXT, max_length=45),
        Field("last_name", TEXT, max_length=45),
        Field("address", TEXT, nullable=True, max_length=100),
        Field(
            "active",
            BOOLEAN,
            default=1,
            check=lambda active: active.cast(INT).isin(0, 1),
        ),
    ),
)

PHONES = Table(
    "phones",
    key=("customer_id", "area_code", "phone_number"),
    fields=(
        Field("customer_id", ID),
        Field("area_code", INT),
        Field("phone_number", TEXT, max_length=20),
        Field(
            "phone_type",
            TEXT,
            nullable=True,
            max_length=1,
            check=lambda code: collated(code).isin(PHONE_TYPES),
        ),
    ),
)

PRODUCTS = Table(
    "products",
    key=("product_id",),
    fields=(
        Field("product_id", ID),
        Field("brand", TEXT, max_length=45),
        Field("product_name", TEXT, max_length=45),
        Field("description", TEXT, nullable=True, max_length=100),
        Field("price", PRICE, check=lambda price: price >= 0),
        Field("stock", INT, check=lambda stock: stock >= 0),
    ),
)

INVOICES = Table(
    "invoices",
    key=("invoice_id",),
    fields=(
        Field("invoice_id", ID),
        Field("invoice_date", DATE),
        Field("net_total", AMOUNT, default=0),
        Field("vat", AMOUNT, default=0),
        Field("gross_total", AMOUNT, default=0),
        Field("customer_id", ID),
    ),
)

INVOICE_LINES = Table(
    "invoice_lines",
    key=("invoice_id", "line_no"),
    fields=(
        Field("invoice_id", ID),
        Field("line_no", INT),
        Field("quantity", QUANTITY, check=lambda quantity: quantity > 0),
        Field("product_id", ID),
        Field("unit_price", PRICE),
        Field(
            "discount_pct",
            PERCENT,
            default=0,
            check=lambda percent: percent.between(0, 100),
        ),
        Field("subtotal", AMOUNT, check=lambda subtotal: subtotal >= 0),
    ),
)

RELATIONAL_TABLES = (CUSTOMERS, PRODUCTS, PHONES, INVOICES, INVOICE_LINES)

# Foreign keys: each child references its parent through a column named after the parent's id.
CHILD_TABLES = {
    CUSTOMERS: (PHONES, INVOICES),
    PRODUCTS: (INVOICE_LINES,),
    INVOICES: (INVOICE_LINES,),
}
FOREIGN_KEYS = [
    (child, parent) for parent, children in CHILD_TABLES.items() for child in children
]

EMBEDDED_PHONE = (
    Field("area_code", INT),
    Field("phone_number", TEXT),
    Field("phone_type", TEXT, nullable=True),
)
CUSTOMER_SNAPSHOT = build_struct_type(
    Field("customer_id", ID), Field("first_name", TEXT), Field("last_name", TEXT)
)
ITEM_SNAPSHOT = build_struct_type(
    Field("line_no", INT),
    Field("product_id", ID),
    Field("brand", TEXT),
    Field("product_name", TEXT),
    Field("quantity", QUANTITY),
    Field("unit_price", PRICE),
    Field("discount_pct", PERCENT),
    Field("subtotal", AMOUNT),
)

# Top-level document fields not in the schema, sorted by name, with values as compact JSON strings.
EXTRAS = Field(
    "extras",
    ArrayType(build_struct_type(Field("field_name", TEXT), Field("field_json", TEXT))),
)

CUSTOMER_DOCS = Table(
    "customer_docs",
    key=("customer_id",),
    fields=(
        Field("customer_id", ID),
        Field("first_name", TEXT),
        Field("last_name", TEXT),
        Field("address", TEXT, nullable=True),
        Field("active", BOOLEAN),
        Field(
            "phones",
            ArrayType(build_struct_type(*EMBEDDED_PHONE)),
            elements=EMBEDDED_PHONE,
        ),
        EXTRAS,
    ),
)

PRODUCT_DOCS = Table(
    "product_docs",
    key=("product_id",),
    fields=(
        Field("product_id", ID),
        Field("brand", TEXT),
        Field("product_name", TEXT),
        Field("description", TEXT, nullable=True),
        Field("price", PRICE),
        Field("stock", INT),
        EXTRAS,
    ),
)

INVOICE_DOCS = Table(
    "invoice_docs",
    key=("invoice_id",),
    fields=(
        Field("invoice_id", ID),
        Field("invoice_date", TIMESTAMP),
        Field("customer", CUSTOMER_SNAPSHOT),
        Field("items", ArrayType(ITEM_SNAPSHOT)),
        Field("net_total", AMOUNT),
        Field("vat", AMOUNT),
        Field("gross_total", AMOUNT),
    ),
)

COLLECTIONS = (CUSTOMER_DOCS, PRODUCT_DOCS, INVOICE_DOCS)

INVOICE_REQUESTS = Table(
    "invoice_requests",
    key=("request_id",),
    fields=(
        Field("request_id", ID),
        Field("requested_at", TIMESTAMP),
        Field("customer_id", ID, nullable=True),
        Field("items_json", TEXT, nullable=True),
    ),
)

CHANGE_REQUESTS = Table(
    "change_requests",
    key=("request_id",),
    fields=(
        Field("request_id", ID),
        Field("requested_at", TIMESTAMP),
        Field("call_name", TEXT),
        Field("customer_id", ID, nullable=True),
        Field("product_id", ID, nullable=True),
        Field("invoice_id", ID, nullable=True),
        Field("new_customer_id", ID, nullable=True),
        Field("new_product_id", ID, nullable=True),
        Field("new_invoice_id", ID, nullable=True),
        Field("first_name", TEXT, nullable=True),
        Field("last_name", TEXT, nullable=True),
        Field("address", TEXT, nullable=True),
        Field("active", INT, nullable=True),
        Field("brand", TEXT, nullable=True),
        Field("product_name", TEXT, nullable=True),
        Field("description", TEXT, nullable=True),
        Field("price", PRICE, nullable=True),
        Field("stock", INT, nullable=True),
    ),
)

STAGED_ROWS = Table(
    "staged_rows",
    key=("row_id",),
    fields=(
        Field("row_id", ID),
        Field("target_table", TEXT),
        Field("row_json", TEXT, nullable=True),
    ),
)

DOC_REQUESTS = Table(
    "doc_requests",
    key=("request_id",),
    fields=(
        Field("request_id", ID),
        Field("requested_at", TIMESTAMP),
        Field("call_name", TEXT),
        Field("customer_id", ID, nullable=True),
        Field("product_id", ID, nullable=True),
        Field("doc_json", TEXT, nullable=True),
    ),
)

LOGS = (INVOICE_REQUESTS, CHANGE_REQUESTS, STAGED_ROWS, DOC_REQUESTS)

TABLES = {table.name: table for table in (*RELATIONAL_TABLES, *COLLECTIONS, *LOGS)}
