"""Checking and inserting one staged row after the other."""

import unicodedata

from tests.models.json_rules import parse, typed_fields
from tests.models.relational import MAX_LENGTHS

COLUMN_TYPES = {
    "customers": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "address": "string",
        "active": "int",
    },
    "products": {
        "product_id": "bigint",
        "brand": "string",
        "product_name": "string",
        "description": "string",
        "price": 10,
        "stock": "int",
    },
    "phones": {
        "customer_id": "bigint",
        "area_code": "int",
        "phone_number": "string",
        "phone_type": "string",
    },
    "invoices": {
        "invoice_id": "bigint",
        "invoice_date": "date",
        "net_total": 12,
        "vat": 12,
        "gross_total": 12,
        "customer_id": "bigint",
    },
    "invoice_lines": {
        "invoice_id": "bigint",
        "line_no": "int",
        "quantity": 10,
        "product_id": "bigint",
        "unit_price": 10,
        "discount_pct": 5,
        "subtotal": 12,
    },
}
KEY_LENGTHS = {"phones": 3, "invoice_lines": 2}
DEFAULTS = {"active": 1, "net_total": 0, "vat": 0, "gross_total": 0, "discount_pct": 0}
NULLABLE_COLUMNS = {"address", "description", "phone_type"}
FOREIGN_KEYS = {
    "phones": {"customer_id": "customers"},
    "invoices": {"customer_id": "customers"},
    "invoice_lines": {"invoice_id": "invoices", "product_id": "products"},
}
CHECKS = {
    "active": lambda value: value in (0, 1),
    "phone_type": lambda value: normalize_text(value) in ("m", "f", "t", "o"),
    "price": lambda value: value >= 0,
    "stock": lambda value: value >= 0,
    "quantity": lambda value: value > 0,
    "discount_pct": lambda value: 0 <= value <= 100,
    "subtotal": lambda value: value >= 0,
}


def normalize_text(text):
    letters = unicodedata.normalize("NFD", text.rstrip(" "))
    return "".join(
        letter for letter in letters if not unicodedata.combining(letter)
    ).lower()


def get_primary_key(table, values):
    parts = list(values.values())[: KEY_LENGTHS.get(table, 1)]
    return tuple(
        normalize_text(part) if isinstance(part, str) else part for part in parts
    )


class StagedRow:
    def __init__(self, row):
        self.id = row["row_id"]
        self.table = row["target_table"]
        self.given = parse(row["row_json"])
        self.is_readable = self.table in COLUMN_TYPES and isinstance(self.given, dict)
        self.filled = DEFAULTS | self.given if self.is_readable else {}
        self.values = (
            typed_fields(self.filled, COLUMN_TYPES[self.table])
            if self.is_readable
            else {}
        )
        self.key = get_primary_key(self.table, self.values)

    def column_faults(self):
        faults = [] if self.is_readable else [("*", "UNREADABLE")]
        for name, value in self.values.items():
            if self.filled.get(name) is None:
                faults += [] if name in NULLABLE_COLUMNS else [(name, "NOT_NULL")]
            elif value is None:
                faults.append((name, "BAD_TYPE"))
            elif type(value) is str and len(value) > MAX_LENGTHS[name]:
                faults.append((name, "TOO_LONG"))
        return faults

    def broken_checks(self):
        present = {
            name: value for name, value in self.values.items() if value is not None
        }
        return [
            name
            for name in CHECKS
            if name in present and not CHECKS[name](present[name])
        ]

    def missing_parents(self, keys):
        return [
            (column, key)
            for column, parent in FOREIGN_KEYS.get(self.table, {}).items()
            if (key := self.values.get(column)) is not None
            and (key,) not in keys[parent]
        ]


def stored_keys(data, tables=tuple(COLUMN_TYPES)):
    return {
        table: {get_primary_key(table, row) for row in data.rows(table)}
        for table in tables
    }


def load(data):
    """Each staged row with its status, parents first."""
    keys = stored_keys(data)
    order = {table: place for place, table in enumerate(COLUMN_TYPES)}
    rows = map(StagedRow, data.calls("staged_rows"))
    for row in sorted(rows, key=lambda row: order.get(row.table, 0)):
        if not row.is_readable:
            yield row, "UNREADABLE"
        elif row.column_faults():
            yield row, "BAD_COLUMN"
        elif row.broken_checks():
            yield row, "BAD_VALUE"
        elif row.key in keys[row.table]:
            yield row, "DUPLICATE_KEY"
        elif row.missing_parents(keys):
            yield row, "ORPHAN"
        else:
            keys[row.table].add(row.key)
            yield row, "LOADED"
