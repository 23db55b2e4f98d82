"""Customer history against a plain version, for exports that land in any order."""

import datetime as dt
import random

from orderwell.operators import history
from orderwell.schemas import CUSTOMER_SCHEMA
from orderwell.sources.tables import Warehouse

SIGNUP = dt.datetime(2022, 5, 1)


def plain_versions(exports):
    """{(customer, segment, country, first day, day it ends)} of exports {day: {customer: (segment, country)}}."""
    days, found = sorted(exports), set()
    for customer in {c for states in exports.values() for c in states}:
        begin = None
        for day, following in zip(days, [*days[1:], None]):
            state = exports[day].get(customer)
            begin = begin or (day if state else None)
            if state and (following is None or exports[following].get(customer) != state):
                found.add((customer, *state, begin, following))
                begin = None
    return found


def test_exports_in_any_order(spark, tmp_path):
    draw = random.Random(5)
    labels = [("a", None), ("b", "US"), (None, None)]
    exports = {f"2023-0{m}-01": {c: draw.choice(labels) for c in range(12) if draw.random() < 0.8} for m in range(1, 6)}
    order = ["2023-03-01", "2023-05-01", "2023-01-01", "2023-04-01", "2023-02-01", "2023-03-01"]  # one lands again
    warehouse, landed = Warehouse(spark, str(tmp_path / "history")), {}
    for day in order:
        rows = [(c, SIGNUP, *state) for c, state in exports[day].items()]
        history.land_customer_export(warehouse, spark.createDataFrame(rows + rows[:2], CUSTOMER_SCHEMA), day)
        landed[day] = exports[day]
        text = lambda d: None if d is None else str(d)
        found = [(r.customer_id, r.segment, r.country, text(r.valid_from), text(r.valid_to))
                 for r in history.valid_versions(warehouse).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_versions(landed)
    orders = spark.createDataFrame([(k, k % 14, dt.datetime(2023, 1 + k % 5, 1 + k % 28)) for k in range(200)] + [(900, None, None)] * 2,
                                   "order_id long, customer_id long, order_date timestamp_ntz")
    joined = history.orders_with_history(orders, history.valid_versions(warehouse)).collect()
    assert len(joined) == 202
    for r in joined:
        day = r.order_date and str(r.order_date.date())
        valid = [v for v in plain_versions(landed) if v[0] == r.customer_id and day and v[3] <= day and (v[4] is None or day < v[4])]
        assert [(r.segment, r.country)] == ([v[1:3] for v in valid] or [(None, None)])
