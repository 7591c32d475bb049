"""Reference model that replays invoice requests and maintenance calls in chronological order."""

from itertools import accumulate

from tests.models.invoicing import InvoicingModel
from tests.models.relational import Database

CHANGE_CALLS = {
    *(f"{action}_customer" for action in ("create", "update", "deactivate", "delete")),
    *(f"{action}_product" for action in ("create", "update")),
}


class Shop:
    def __init__(self, data):
        self.database = Database(data)
        self.till = InvoicingModel(data)
        self.invoices = []
        self.outcomes = []
        self.deleted = set()
        timeline = []
        for is_sale, log_name in enumerate(["change_requests", "invoice_requests"]):
            calls = data.calls(log_name)
            effective_times = accumulate((call["requested_at"] for call in calls), max)
            timeline += [
                (time, is_sale, call["request_id"], call)
                for time, call in zip(effective_times, calls)
                if is_sale or call["call_name"] in CHANGE_CALLS
            ]
        for call_no, (_, is_sale, request_id, call) in enumerate(
            sorted(timeline), start=1
        ):
            call_name = call.get("call_name", "create_invoice")
            outcome = self._sell(call) if is_sale else self._change(call)
            self.outcomes.append((call_name, request_id, call_no, *outcome))

    def _sell(self, request):
        previous_line_count = len(self.till.lines)
        _, status, *header = self.till.bill(request)
        if status == "CREATED":
            self.invoices.append(header)
            self.database.blockers["customer"][request["customer_id"]] += 1
        for _, _, _, product, *_ in self.till.lines[previous_line_count:]:
            self.database.rows["product"][product]["stock"] = self.till.stock[product]
        return status, header[0], *header[2:5]

    def _change(self, call):
        status, key, row = self.database.apply(call)
        if status == "DELETED":
            self.deleted.add(key)
        if "price" in row:
            self.till.prices[key], self.till.stock[key] = row["price"], row["stock"]
        elif row.get("active"):
            self.till.buyers.add(key)
        elif row or status == "DELETED":
            self.till.buyers.discard(key)
        return status, key if row or status == "DELETED" else None, None, None, None
