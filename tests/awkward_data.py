"""Generate a small shop dataset of edge cases and invalid records.

All names, numbers and deliberately malformed JSON strings are synthetic. The data has key skew
(id 1 is on a third of all rows), id collisions, orphaned records, low stock, and out-of-order
request logs with duplicates.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tests.support import Dataset

NAMES = [
    ("Velumar", "Dorquez"),
    ("VELÚMAR  ", "dorque\u0301z"),
    (" Velumar", "Dorquez"),
    ("Nirelia", "Ostravin"),
    ("nirélia", "OSTRAVIN "),
    ("", "𝔘" * 45),
    ('Quo"te', "Back\\slash"),
]
BRANDS = ["Brivalto", "BRIVÁLTO ", "Briva\u0301lto", " Brivalto", "Okto", "okto", ""]
PRICES = ["0.00", "0.30", "0.02", "19.99", "19.99", "250.00", "99999999.99"]
QUANTITIES = [
    "1",
    "1",
    "1",
    "2",
    "2",
    "3",
    "1.50",
    "1.51",
    "4.995",
    '"2"',
    '"0.15e1"',
    "1e1",
]
INVALID_QUOTED_NUMBERS = ['" 2"', '"02"', '"1\\n"']
EDGE_CASE_QUANTITIES = [
    "0.50",
    "-2",
    "200",
    "99999999.99",
    "99999999.995",
    *INVALID_QUOTED_NUMBERS,
    "1e400",
]
MALFORMED_JSON = ["{", "{'a':1}", '{"a":1,}', "{} x", "{}}", "NaN"]
NON_OBJECT_JSON = [None, "", " ", "null", "7", '"text"', "[]", "[{}]", *MALFORMED_JSON]
HUGE_INTEGERS = ["2147483648", "1" + "0" * 19]
INVALID_VALUES = [
    "null",
    "true",
    '"7"',
    '"x"',
    "1.0",
    "-1",
    "0",
    "[]",
    "{}",
    *HUGE_INTEGERS,
]
EXTRAS = {
    "note": ['"a"', '"é"', "null"],
    "zone": ["1", "true", '"1"'],
    "extras": ['{"a":[1,2.5],"b":null}', '{"a":[10E-1,0.25e1],"b":null}'],
    "count": ["100", "1e2", "1e400", "10e399", '"1e2"'],
    "serial": ["1234567890" * 4, "1234567890" * 3 + "1234567891"],
}


def write_awkward_tables(folder, seed=0):
    return Dataset.write(folder, **_ShopDataGenerator(seed).tables())


def _json_object(fields):
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields.items()) + "}"


def _json_array(elements):
    return "[" + ",".join(elements) + "]"


class _RandomValueGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, common_value, *rare_values):
        return common_value if self.random() < 0.9 else self.choice(rare_values)

    def maybe(self, value):
        return self.pick(value, None)

    def several(self, factory, min_count, max_count):
        return [factory() for _ in range(self.randint(min_count, max_count))]

    def key(self, max_id):
        return self.pick(1, self.randint(1, max_id), self.randint(1, max_id))

    def instant(self, year, days):
        offset = timedelta(
            days=self.randrange(days), hours=self.pick(0, 1, 23), microseconds=7
        )
        return datetime(year, 1, 1, tzinfo=timezone.utc) + offset

    def text(self, max_length):
        return self.mostly(
            self.pick("a", "b", ""), "𝔘" * max_length, "x" * max_length + " "
        )

    def spoil(self, fields, rate=0.05):
        """Serialize `fields` as a JSON object, randomly dropping or corrupting some of them."""
        retained = {
            name: value for name, value in fields.items() if self.random() > rate
        }
        corrupted = {
            name: self.choice(INVALID_VALUES)
            for name in retained
            if self.random() < rate
        }
        return _json_object(retained | corrupted)


class _ShopDataGenerator(_RandomValueGenerator):
    def tables(self):
        invoices = [self.invoice(n) for n in range(1, 121)]
        lines = list(
            {line[:2]: line for line in self.several(self.line, 500, 500)}.values()
        )
        phones = list(
            {phone[:3]: phone for phone in self.several(self.phone, 70, 70)}.values()
        )
        customers = [self.customer(n) for n in range(1, 41)]
        products = [self.product(n) for n in range(1, 21)]
        doc_customers = [*customers[:30], (45, "", "", None, True)]
        return {
            "customers": customers,
            "phones": phones,
            "products": products,
            "invoices": invoices[:115],
            "invoice_lines": lines,
            "customer_docs": [
                self.customer_doc(customer, phones) for customer in doc_customers
            ],
            "product_docs": [
                self.product_doc(product) for product in products if product[0] % 4
            ],
            "invoice_docs": [
                self.invoice_doc(invoice, lines) for invoice in invoices[30:]
            ],
            "invoice_requests": self.log(self.invoice_request, 400),
            "change_requests": self.log(self.change_request, 900),
            "staged_rows": self.log(self.staged_row, 900),
            "doc_requests": self.log(self.doc_request, 1200),
        }

    def customer(self, customer_id):
        return (
            customer_id,
            *self.choice(NAMES),
            self.maybe("Pier 4"),
            customer_id % 7 != 0,
        )

    def phone(self):
        number = self.pick("55-{}", "55 {}", "055{}", "55{} ext").format(self.key(20))
        customer_id = self.randint(1, 44)
        area_code = self.mostly(11, 12)
        return (customer_id, area_code, self.mostly(number, "none"), self.maybe("m"))

    def product(self, product_id):
        price = Decimal(PRICES[product_id % len(PRICES)])
        stock = (
            500
            if price > 1000
            else 150 if product_id == 1 else self.pick(0, 10, 30, 60)
        )
        return (
            product_id,
            self.choice(BRANDS),
            f"Part {product_id}",
            self.maybe("boxed"),
            price,
            stock,
        )

    def invoice(self, invoice_id):
        net = Decimal(self.pick("0.00", "0.50", "19.99", "-3.50", "9999999999.99"))
        vat = Decimal(self.pick("0.00", "0.11", "4.20", "-0.74"))
        invoice_date = self.instant(2024, self.pick(1, 700, 700)).date()
        return (invoice_id, invoice_date, net, vat, net, self.key(22) * 2 - 1)

    def line(self):
        quantity = Decimal(self.pick("0.25", "1", "5", "10", "99999999.99"))
        price = Decimal(self.choice(PRICES))
        discount = Decimal(self.pick(0, 5, 10))
        key = (self.key(123), self.randint(1, 300))
        return (
            *key,
            quantity,
            self.key(18) + self.mostly(0, 20),
            price,
            discount,
            price,
        )

    def extras(self):
        names = sorted(self.sample(list(EXTRAS), self.randint(0, 2)))
        return [(name, self.choice(EXTRAS[name])) for name in names]

    def customer_doc(self, customer, phones):
        numbers = [phone[1:] for phone in phones if phone[0] == customer[0]]
        embedded = self.pick(numbers, numbers, numbers + numbers[:1], [*numbers, None])
        return (
            *customer[:3],
            self.mostly(customer[3], ""),
            customer[4],
            embedded,
            self.extras(),
        )

    def product_doc(self, product):
        return (*self.pick(product, self.product(product[0])), self.extras())

    def item(self, line):
        _, line_no, quantity, line_product_id, *amounts = line
        product_id = self.mostly(line_product_id, None)
        brand = self.mostly(self.choice(BRANDS), None)
        return (
            line_no,
            product_id,
            brand,
            f"Part {line_product_id}",
            quantity,
            *amounts,
        )

    def invoice_doc(self, invoice, lines):
        invoice_id, date, *totals, customer_id = invoice
        items = [self.item(line) for line in lines if line[0] == invoice_id]
        timestamp = datetime(date.year, date.month, date.day, tzinfo=timezone.utc)
        timestamp += timedelta(microseconds=self.pick(0, 0, -1, 86_399_999_999))
        customer_id = self.mostly(customer_id, None, 2)
        customer = (customer_id, *self.mostly(self.choice(NAMES), (None, None)))
        items = self.pick(items, items, items + items[:1], [*items, None])
        return (
            invoice_id,
            timestamp,
            customer,
            items,
            *self.mostly(totals, [Decimal(1)] * 3),
        )

    def log(self, factory, count):
        calls = [
            {"request_id": n, "row_id": n, "requested_at": self.instant(2026, 90)}
            | factory()
            for n in range(2**33, 2**33 + 3 * count, 3)
        ]
        calls += self.choices(calls, k=count // 10)
        self.shuffle(calls)
        return calls

    def invoice_request(self):
        def make_item():
            quantity = self.mostly(self.choice(QUANTITIES), *EDGE_CASE_QUANTITIES)
            return self.spoil(
                {"quantity": quantity, "product_id": self.key(21)}, rate=0.01
            )

        expensive_item = {"product_id": "6", "quantity": self.pick(95, 200)}
        overflow = json.dumps([expensive_item, {"product_id": 1, "quantity": 1}])
        typical = _json_array(self.several(make_item, 1, 4))
        items = self.mostly(
            typical, overflow, overflow, f"[{make_item()}]]", f"[{make_item()},3]"
        )
        return {
            "customer_id": self.mostly(self.key(42), None),
            "items_json": self.mostly(items, "{ }", *NON_OBJECT_JSON),
        }

    def change_request(self):
        action = self.pick("create", "update", "update", "delete", "rekey", "rekey")
        entities = [
            "customer",
            "product",
            *(["invoice"] if action in ("delete", "rekey") else []),
        ]
        other_calls = ["deactivate_customer"] * 3 + ["Update_Product"]
        call = {
            "call_name": self.mostly(f"{action}_{self.choice(entities)}", *other_calls)
        }
        for name, max_id in (
            ("customer_id", 70),
            ("product_id", 40),
            ("invoice_id", 200),
        ):
            call |= {
                prefix + name: self.mostly(self.key(max_id), None)
                for prefix in ("", "new_")
            }
        short_text_columns = ("first_name", "last_name", "brand", "product_name")
        values = {name: self.text(45) for name in short_text_columns}
        values |= {name: self.text(100) for name in ("address", "description")}
        values["active"] = self.mostly(self.pick(0, 1), 2)
        values["price"] = Decimal(self.mostly(self.choice(PRICES), "-0.01"))
        values["stock"] = self.mostly(self.randrange(5), -1)
        fill_rate = 0.95 if action == "create" else 0.3
        return call | {
            name: value for name, value in values.items() if self.random() < fill_rate
        }

    def json_fields(self, table):
        def make_text(max_length):
            return json.dumps(
                self.text(max_length), ensure_ascii=self.pick(True, False)
            )

        edge_case_amounts = ["-0.004", "-0.005", "9999999999.995", "1.004e0"]
        invalid_dates = ['"2025-02-29"', '"2025-1-05"', '"2025-01-05T00"']
        edge_case_types = ['"T "', '"X"', '""']
        amount = self.mostly(
            self.pick("19.99", "19.994", "5", "1e2"), *edge_case_amounts
        )
        return {
            "customers": {
                "customer_id": self.key(70),
                "first_name": make_text(45),
                "last_name": make_text(45),
                "address": self.mostly(make_text(100), "null"),
                "active": self.mostly(self.pick(0, 1), 2),
            },
            "phones": {
                "customer_id": self.key(90),
                "area_code": 11,
                "phone_number": self.pick(
                    '"551 EXT "', '"551 éxt"', '"55-1"', '" 55-1"', make_text(20)
                ),
                "phone_type": self.mostly(
                    self.pick('"M"', '"f"', '"Ó"', "null"), *edge_case_types
                ),
            },
            "products": {
                "product_id": self.key(40),
                "brand": make_text(45),
                "product_name": make_text(45),
                "description": self.mostly(make_text(100), "null"),
                "price": amount,
                "stock": self.mostly(self.randrange(2), -1),
            },
            "invoices": {
                "invoice_id": 141 - self.key(40),
                "invoice_date": self.mostly('"2024-02-29"', *invalid_dates),
                "net_total": amount,
                "vat": 0,
                "gross_total": amount,
                "customer_id": self.randint(1, 200),
            },
            "invoice_lines": {
                "invoice_id": 141 - self.key(40),
                "line_no": self.key(4),
                "quantity": self.mostly(2, "0.004"),
                "product_id": self.key(50),
                "unit_price": amount,
                "discount_pct": self.mostly(5, "100.004", "100.005", "999.995"),
                "subtotal": amount,
            },
        }[table]

    def staged_row(self):
        table = self.pick(
            "customers", "phones", "products", "invoices", "invoice_lines"
        )
        row_json = self.mostly(
            self.spoil(self.json_fields(table)), " {\n} ", *NON_OBJECT_JSON
        )
        return {
            "target_table": self.mostly(table, table, table.upper()),
            "row_json": row_json,
        }

    def embedded(self, table):
        def make_element():
            return self.mostly(self.spoil(self.json_fields(table)), "null", "3")

        return _json_array(self.several(make_element, 0, 2))

    def doc_request(self):
        call_name = self.pick(
            *["create_customer", "update_customer", "update_product"] * 2,
            *[
                "create_product",
                "create_invoice",
                "deactivate_customer",
                "delete_customer",
            ],
        )
        action, entity = call_name.split("_")
        fields = self.json_fields(f"{entity}s") | dict(self.extras())
        if entity == "customer":
            fields |= {
                "active": self.pick("true", "false"),
                "phones": self.embedded("phones"),
            }
        if entity == "invoice":
            edge_case_times = ["25:00:00Z", "10:00:00", "10:00Z"]
            time = self.mostly(
                self.pick("23:59:59.25-03:30", "00:00:00Z"), *edge_case_times
            )
            fields["invoice_date"] = f'"2026-01-31T{time}"'
            fields["customer"] = self.spoil(self.json_fields("customers"))
            fields["items"] = self.embedded("invoice_lines")
        if action == "update":
            reformatted_extras = {"extras": '{"b": null, "a": [1.0, 2.50]}'}
            fields |= self.mostly({}, {"size.width": 1}, reformatted_extras)
            fields = dict(self.sample(list(fields.items()), self.pick(0, 1, 1, 1, 2)))
        return {
            "call_name": call_name,
            "customer_id": self.mostly(self.key(50), None),
            "product_id": self.mostly(self.key(25), None),
            "doc_json": self.mostly(self.spoil(fields, rate=0.03), *NON_OBJECT_JSON),
        }
