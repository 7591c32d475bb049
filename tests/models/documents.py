"""A document collection that takes one call after the other."""

from tests.models.json_rules import compact, comparable, parse, cast_value, typed_fields

FIELD_TYPES = {
    "customer": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "address": "string",
        "active": "boolean",
        "phones": "array",
    },
    "product": {
        "product_id": "bigint",
        "brand": "string",
        "product_name": "string",
        "description": "string",
        "price": 10,
        "stock": "int",
    },
    "invoice": {
        "invoice_id": "bigint",
        "invoice_date": "timestamp",
        "customer": "object",
        "items": "array",
        "net_total": 12,
        "vat": 12,
        "gross_total": 12,
    },
}
NESTED_FIELD_TYPES = {
    "phones": {"area_code": "int", "phone_number": "string", "phone_type": "string"},
    "customer": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
    },
    "items": {
        "line_no": "int",
        "product_id": "bigint",
        "brand": "string",
        "product_name": "string",
        "quantity": 10,
        "unit_price": 10,
        "discount_pct": 5,
        "subtotal": 12,
    },
}
OPTIONAL_FIELDS = {"address", "description", "phone_type"}


def violations(document, kinds, prefix=""):
    if not isinstance(document, dict):
        return [(prefix[:-1], "BAD_TYPE") if prefix else ("*", "UNREADABLE")]
    found = []
    for name, kind in kinds.items():
        value = document.get(name)
        if cast_value(value, kind) is None and not (
            value is None and name in OPTIONAL_FIELDS
        ):
            found.append((prefix + name, "BAD_TYPE" if name in document else "MISSING"))
        elif name == "phones":
            for place, phone in enumerate(value):
                found += violations(
                    phone, NESTED_FIELD_TYPES["phones"], f"phones.{place}."
                )
    return found


class Collection:
    """Documents are held as plain dictionaries, undeclared fields among the declared ones."""

    def __init__(self, data, entity):
        self.kinds = FIELD_TYPES[entity]
        self.key = f"{entity}_id"
        self.documents = data.by_id(f"{entity}_docs")
        for document in self.documents.values():
            extras = document.pop("extras", [])
            document |= {
                extra["field_name"]: parse(extra["field_json"]) for extra in extras
            }

    def apply(self, call):
        """The call's status and the id it is about."""
        action = call["call_name"].split("_")[0]
        key = call.get(self.key)
        if action == "create":
            return self._create(parse(call["doc_json"]))
        if action == "delete":
            return "DELETED" if self.documents.pop(key, None) else "NOT_FOUND", key
        patch = {"active": False} if action == "deactivate" else parse(call["doc_json"])
        return self._update(key, patch), key

    def row(self, key):
        document = self.documents[key]
        declared = [document[name] for name in self.kinds]
        extras = [
            (n, compact(v)) for n, v in sorted(document.items()) if n not in self.kinds
        ]
        return declared if self.key == "invoice_id" else [*declared, extras]

    def rows(self):
        return [self.row(key) for key in self.documents]

    def _create(self, document):
        if violations(document, self.kinds):
            return "INVALID", None
        key = document[self.key]
        if key in self.documents:
            return "DUPLICATE_KEY", key
        self.documents[key] = dict.fromkeys(self.kinds) | self._typed(document)
        return "INSERTED", key

    def _update(self, key, patch):
        if not isinstance(patch, dict) or any(
            name == self.key or "." in name for name in patch
        ):
            return "BAD_PATCH"
        if key not in self.documents:
            return "NOT_FOUND"
        if violations(
            patch, {name: kind for name, kind in self.kinds.items() if name in patch}
        ):
            return "INVALID"
        patched = self.documents[key] | self._typed(patch)
        if comparable(patched) == comparable(self.documents[key]):
            return "UNCHANGED"
        self.documents[key] = patched
        return "MODIFIED"

    def _typed(self, document):
        def read(name, value):
            if self.kinds.get(name) == "array":
                return [
                    typed_fields(element, NESTED_FIELD_TYPES[name]) for element in value
                ]
            if self.kinds.get(name) == "object":
                return typed_fields(value, NESTED_FIELD_TYPES[name])
            return cast_value(value, self.kinds[name]) if name in self.kinds else value

        return {name: read(name, value) for name, value in document.items()}
