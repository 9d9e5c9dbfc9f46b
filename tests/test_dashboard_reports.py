"""The monthly dashboard reports equal a plain Python count over the same rows, one row at a time."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from pathlight.plans import conversion
from pathlight.sources.tables import read_web_tables

SEARCH_ENGINES = ("https://www.gsearch.com", "https://www.bsearch.com")


def rounded(part, whole, places, factor=1):
    """``factor * part / whole``, exact until it is rounded; None without a divisor or a part."""
    if part is None or not whole:
        return None
    share = Fraction(part) * factor / whole * 10 ** places
    digits = Decimal(share.numerator) / Decimal(share.denominator)
    return float(digits.quantize(Decimal(1), ROUND_HALF_UP).scaleb(-places))


def added(values):
    """The sum of the values that are known, None if none is."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


@pytest.fixture(params=["small_dir", "odd_dir"])
def shop(request, spark):
    """The tables, their sessions by id and their orders by id."""
    tables = read_web_tables(spark, request.getfixturevalue(request.param))
    sessions = {row.website_session_id: row for row in tables.sessions.collect()}
    orders = {row.order_id: row for row in tables.orders.collect() if row.website_session_id in sessions}
    return tables, sessions, orders


def in_months(sessions, orders):
    """``{(year, month): (sessions, orders)}`` by the month in which a session began."""
    months = defaultdict(lambda: ([], []))
    for row in sessions.values():
        months[row.created_at.year, row.created_at.month][0].append(row)
    for order in orders.values():
        began = sessions[order.website_session_id].created_at
        months[began.year, began.month][1].append(order)
    return months


def test_paid_search_conversion(shop):
    tables, sessions, orders = shop
    visits, bought = defaultdict(int), defaultdict(int)
    for row in sessions.values():
        visits[row.created_at.year, row.created_at.month, row.device_type, row.utm_source] += 1
    for order in orders.values():
        row = sessions[order.website_session_id]
        bought[row.created_at.year, row.created_at.month, row.device_type, row.utm_source] += 1
    want = []
    for key in {k[:3] for k in visits if k[3] in ("gsearch", "bsearch")}:
        first, second = (*key, "gsearch"), (*key, "bsearch")
        counts = [(visits.get(k, 0), bought.get(k, 0)) for k in (first, second)]
        want.append((*key, *(x for n, o in counts for x in (n, o, rounded(o, n, 1, 100))),
                     rounded(counts[1][0], counts[0][0], 1, 100)))
    want.sort(key=lambda row: (row[2] is not None, row[2] or "", row[0], row[1]))
    assert list(map(tuple, conversion.paid_search_conversion(tables.sessions, tables.orders).collect())) == want


def test_monthly_orders(shop):
    tables, sessions, orders = shop
    want = []
    for month, (visits, placed) in in_months(sessions, orders).items():
        products = [o.primary_product_id for o in placed]
        want.append((*month, len(placed), rounded(len(placed), len(visits), 1, 100),
                     rounded(added(o.price_usd for o in placed), len(visits), 2),
                     *(products.count(p) for p in (1, 2, 3, 4))))
    got = conversion.monthly_order_kpis(tables.sessions, tables.orders).collect()
    assert list(map(tuple, got)) == sorted(want)


def test_product_revenue_and_margin(shop):
    tables, sessions, orders = shop
    want = {}
    for month, (_, placed) in in_months(sessions, orders).items():
        sold = [o for o in placed if o.primary_product_id is not None]
        if sold:
            want[month] = tuple(added(value(o) for o in sold if o.primary_product_id == p) for p in (1, 2, 3, 4)
                                for value in (lambda o: o.price_usd, margin))
    got = conversion.product_revenue_margin(tables.sessions, tables.orders).collect()
    assert [tuple(row)[:2] for row in got] == sorted(want)
    assert {tuple(row)[:2]: tuple(row)[2:] for row in got} == want


def margin(order):
    return None if None in (order.price_usd, order.cogs_usd) else order.price_usd - order.cogs_usd
