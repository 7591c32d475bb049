"""Reference model that bills invoice requests sequentially."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from tests.models.json_rules import MALFORMED, NUMBER, cents, parse, cast_value


def parse_basket_items(items_json):
    """Return (product_id, quantity, missing_field) for each element of a basket."""

    def read_field(element, key, data_type):
        value = element.get(key)
        is_quoted = type(value) is str and NUMBER.fullmatch(value)
        return cast_value(parse(value) if is_quoted else value, data_type)

    basket = parse(items_json)
    objects = (
        [e if isinstance(e, dict) else {} for e in basket]
        if isinstance(basket, list)
        else []
    )
    schema = {"product_id": "bigint", "quantity": 10}
    return [
        (
            *(read_field(e, *field) for field in schema.items()),
            not set(schema) <= set(e),
        )
        for e in objects
    ]


def sum_quantities_by_product(items_json):
    """Map each product to its total quantity, or None if all are null or the sum overflows."""
    quantities = {}
    for product_id, quantity, _ in parse_basket_items(items_json):
        quantities.setdefault(product_id, []).extend(
            [] if quantity is None else [quantity]
        )
    return {
        p: sum(q) if q and abs(sum(q)) < 10**8 else None for p, q in quantities.items()
    }


class InvoicingModel:
    def __init__(self, data):
        self.buyers = {c["customer_id"] for c in data.rows("customers") if c["active"]}
        self.prices = {p["product_id"]: p["price"] for p in data.rows("products")}
        self.stock = {p["product_id"]: p["stock"] for p in data.rows("products")}
        self.last_id = max((i["invoice_id"] for i in data.rows("invoices")), default=0)
        self.lines = []
        self.refused = Counter()

    def validate(self, request):
        items_json = request["items_json"]
        basket = parse(items_json)
        quantities = sum_quantities_by_product(items_json)
        if items_json is not None and basket is MALFORMED:
            return "MALFORMED_JSON"
        if items_json is None or basket in ([], {}):
            return "EMPTY_BASKET"
        if request["customer_id"] not in self.buyers:
            return "INVALID_CUSTOMER"
        if not isinstance(basket, list):
            return "NO_VALID_ITEMS"
        if any(missing for *_, missing in parse_basket_items(items_json)) or None in (
            *quantities,
            *quantities.values(),
        ):
            return "INVALID_ITEM"
        if min(quantities.values()) <= 0:
            return "NON_POSITIVE_QUANTITY"
        return (
            "VALID"
            if all(product in self.prices for product in quantities)
            else "UNKNOWN_PRODUCT"
        )

    def quote(self, request):
        """Return (line_no, product_id, quantity, unit_price, discount_pct, subtotal) per line."""
        quantities = sum_quantities_by_product(request["items_json"])
        valid_items = sorted(
            (p, q) for p, q in quantities.items() if p in self.prices and (q or 0) > 0
        )
        lines = []
        for line_no, (product, quantity) in enumerate(valid_items, start=1):
            price = self.prices[product]
            discount_pct = 10 if quantity >= 10 else 5 if quantity >= 5 else 0
            subtotal = cents(quantity * price * (100 - discount_pct) / 100)
            lines.append((line_no, product, quantity, price, discount_pct, subtotal))
        return lines

    def totals(self, request):
        net = sum(line[-1] for line in self.quote(request))
        vat = cents(net * Decimal("0.21"))
        return net, vat, net + vat

    def short_product(self, request):
        items = sum_quantities_by_product(request["items_json"]).items()
        return min(
            (p for p, q in items if not Decimal("0.5") < q <= self.stock[p]),
            default=None,
        )

    def take_stock(self, request):
        for product, quantity in sum_quantities_by_product(
            request["items_json"]
        ).items():
            self.stock[product] = int(
                (self.stock[product] - quantity).quantize(1, ROUND_HALF_UP)
            )

    def bill(self, request):
        """Bill a request and return its ID, status and invoice header (all None if rejected)."""
        status = self.validate(request)
        quote = self.quote(request)
        amounts = [*self.totals(request), *(line[-1] for line in quote)]
        if status == "VALID" and self.short_product(request) is not None:
            status = "INSUFFICIENT_STOCK"
            self.refused.update(sum_quantities_by_product(request["items_json"]))
        elif status == "VALID" and max(map(abs, amounts)) >= 10**10:
            status = "AMOUNT_OVERFLOW"
        if status != "VALID":
            return (request["request_id"], status, *[None] * 6)
        self.take_stock(request)
        self.last_id += 1
        for line_no, product, quantity, *amounts in quote:
            self.lines.append((self.last_id, line_no, quantity, product, *amounts))
        header = (
            request["requested_at"].date(),
            *self.totals(request),
            request["customer_id"],
        )
        return (request["request_id"], "CREATED", self.last_id, *header)
