"""In-memory reference model of the five tables that applies maintenance calls sequentially."""

from collections import Counter

MAX_LENGTHS = {
    "first_name": 45,
    "last_name": 45,
    "address": 100,
    "phone_number": 20,
    "phone_type": 1,
    "brand": 45,
    "product_name": 45,
    "description": 100,
}
FIELDS = {
    "customer": ["first_name", "last_name", "address", "active"],
    "product": ["brand", "product_name", "description", "price", "stock"],
    "invoice": [],
}
ACTIONS = {
    "customer": ["create", "update", "deactivate", "delete", "rekey"],
    "product": ["create", "update", "delete", "rekey"],
    "invoice": ["delete", "rekey"],
}
OPTIONAL_FIELDS = {"address", "active", "description"}


class Database:
    def __init__(self, data):
        self.rows = {entity: data.by_id(f"{entity}s") for entity in FIELDS}
        self.last_id = {
            entity: max(rows, default=0) for entity, rows in self.rows.items()
        }
        self.phones = Counter(phone["customer_id"] for phone in data.rows("phones"))
        self.blockers = {
            "customer": Counter(
                invoice["customer_id"] for invoice in data.rows("invoices")
            ),
            "product": Counter(
                line["product_id"] for line in data.rows("invoice_lines")
            ),
            "invoice": Counter(
                line["invoice_id"] for line in data.rows("invoice_lines")
            ),
        }
        self.updates = Counter()

    def apply(self, call):
        """Apply a call and return its status, target ID and resulting row (empty if none)."""
        action, entity = call["call_name"].split("_")
        status = getattr(self, f"_{action}")(entity, call[f"{entity}_id"], call)
        key = call[f"{entity}_id"]
        if action == "create":
            key = self.last_id[entity] if status == "CREATED" else None
        current_key = call[f"new_{entity}_id"] if action == "rekey" else key
        succeeded = status in ("CREATED", "UPDATED", "DEACTIVATED", "REKEYED")
        return status, key, dict(self.rows[entity][current_key]) if succeeded else {}

    def report(self, call):
        """Apply a call if supported, and return its outcome with the resulting or deleted row."""
        prefix = (call["request_id"], call["call_name"])
        columns = sum(FIELDS.values(), [])
        action, _, entity = call["call_name"].partition("_")
        if action not in ACTIONS.get(entity, ()):
            return (*prefix, "UNKNOWN_CALL", *[None] * (2 + len(columns)))
        previous_row = self.rows[entity].get(call[f"{entity}_id"])
        status, key, row = self.apply(call)
        row = previous_row if status == "DELETED" else row
        if not row:
            return (*prefix, status, *[None] * (2 + len(columns)))
        original_id = row[f"{entity}_id"]
        phone_count = self.phones[original_id] if entity == "customer" else 0
        key = call[f"new_{entity}_id"] if action == "rekey" else key
        return (
            *prefix,
            status,
            key,
            self.blockers[entity][original_id] + phone_count,
            *map(row.get, columns),
        )

    def _create(self, entity, _, call):
        values = self._given(entity, call)
        if self._too_long(values):
            return "TOO_LONG"
        if set(FIELDS[entity]) - OPTIONAL_FIELDS - set(values):
            return "MISSING_VALUE"
        if self._bad_value(values):
            return "BAD_VALUE"
        key = self.last_id[entity] = self.last_id[entity] + 1
        defaults = {name: True if name == "active" else None for name in FIELDS[entity]}
        self.rows[entity][key] = {f"{entity}_id": key} | defaults | values
        return "CREATED"

    def _update(self, entity, key, call):
        values = self._given(entity, call)
        if self._too_long(values):
            return "TOO_LONG"
        if key not in self.rows[entity]:
            return "NOT_FOUND"
        if self._bad_value(values):
            return "BAD_VALUE"
        self.rows[entity][key] |= values
        self.updates[entity, key] += 1
        return "UPDATED"

    def _deactivate(self, entity, key, _):
        if key not in self.rows[entity]:
            return "NOT_FOUND"
        self.rows[entity][key]["active"] = False
        return "DEACTIVATED"

    def _delete(self, entity, key, _):
        if key not in self.rows[entity]:
            return "NOT_FOUND"
        if self.blockers[entity][self.rows[entity][key][f"{entity}_id"]]:
            return "HAS_INVOICES" if entity == "customer" else "REFERENCED"
        row = self.rows[entity].pop(key)
        if entity == "invoice":
            self.blockers["customer"][row["customer_id"]] -= 1
        return "DELETED"

    def _rekey(self, entity, key, call):
        """Change a row's key. Its ID field is unchanged so that child rows can still be found."""
        rows = self.rows[entity]
        new_key = call[f"new_{entity}_id"]
        if key not in rows:
            return "NOT_FOUND"
        if new_key is None:
            return "MISSING_VALUE"
        if new_key != key and new_key in rows:
            return "KEY_IN_USE"
        rows[new_key] = rows.pop(key)
        self.last_id[entity] = max(self.last_id[entity], new_key)
        return "REKEYED"

    @staticmethod
    def _given(entity, call):
        return {name: call[name] for name in FIELDS[entity] if call[name] is not None}

    @staticmethod
    def _too_long(values):
        return any(
            len(values.get(name, "")) > limit for name, limit in MAX_LENGTHS.items()
        )

    @staticmethod
    def _bad_value(values):
        is_negative = values.get("price", 0) < 0 or values.get("stock", 0) < 0
        return is_negative or values.get("active", 1) not in (0, 1)
