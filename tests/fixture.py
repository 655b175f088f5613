"""A tiny hand-made store (all names, emails and ids are made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

from shoplake.schemas import RAW_CUSTOMERS, RAW_ORDERS

UTC = dt.timezone.utc


def ts(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=UTC)


def items(*lines):
    return json.dumps([{"id": 100 + i, "product_id": p, "vendor": v, "quantity": q, "price": price}
                       for i, (p, v, q, price) in enumerate(lines)])


def addr(city, country):
    return json.dumps({"city": city, "country_code": country})


def order(id_, cust, created, status, price, disc, tax, bill, tags, deleted=None, lines=None, updated=None):
    customer = None if cust is False else json.dumps({"id": cust})
    return (id_, customer, created, updated or created, deleted, status, None, "EUR",
            None if price is None else Decimal(price), Decimal("0.00"), Decimal(disc), Decimal(tax),
            bill, lines, tags, "web", None, updated or created)


ORDERS = [
    order(10, 1, ts(2024, 1, 5), "paid", "100.00", "10.00", "15.00", addr("Berlin", "DE"), "VIP",
          lines=items((1, "Acme", 2, "30.00"), (2, "Bolt", 1, "35.00"))),
    order(11, 2, ts(2024, 1, 31, 23, 30), "paid", "80.00", "0.00", "12.00", addr("Wien", "AT"), "referral",
          lines=items((1, "Acme", 1, "68.00"))),
    order(15, False, ts(2024, 1, 20), "paid", "20.01", "0.00", "3.00", None, None, lines="[]"),
    order(12, 1, ts(2024, 2, 4), "paid", "50.00", "5.00", "7.00", addr("Berlin", "DE"), "non-vip",
          lines=items((2, "Bolt", 3, "16.00"))),
    order(13, 3, ts(2024, 2, 10), "paid", "10.01", "0.00", "1.00", addr("Bonn", "DE"), None, lines=None),
    order(14, 4, ts(2024, 2, 11), "partially_refunded", "40.00", "0.00", "0.00", None, None,
          lines=items((3, "Core", 1, "40.00"))),
    order(16, 2, ts(2024, 2, 12), "paid", "999.00", "0.00", "0.00", None, None, deleted=ts(2024, 2, 13),
          lines=items((1, "Acme", 1, "999.00"))),
    order(None, 2, ts(2024, 2, 14), "paid", "7.00", "0.00", "0.00", None, None, lines=items((1, "Acme", 1, "7.00"))),
    order(19, 99, ts(2024, 3, 1), "paid", "0.00", "0.00", "0.00", None, None, lines="[]"),
    order(17, 4, ts(2024, 3, 2), None, "5.00", "0.00", "0.00", None, None, lines=None),
]


def customer(id_, email, created, address, tags):
    return (id_, email, None, None, None, "enabled", True, False, tags, "EUR", created, created, address, created)


CUSTOMERS = [
    customer(1, "a@example.com", ts(2023, 12, 15),
             json.dumps({"first_name": "Ada", "last_name": "One", "city": "Berlin", "country_code": "DE"}),
             "VIP, newsletter"),
    customer(2, "b@example.com", ts(2024, 1, 2),
             json.dumps({"first_name": "Bo", "last_name": "Two", "city": "Wien", "country_code": "AT"}),
             "non-vip, Referral"),
    customer(3, None, ts(2024, 1, 31, 23, 30), None, None),
    customer(4, "a@example.com", ts(2024, 2, 1), "{}", ""),
    customer(None, None, ts(2024, 2, 2), None, None),
]


def frames(spark):
    return spark.createDataFrame(ORDERS, RAW_ORDERS), spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS)
