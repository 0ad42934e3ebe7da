"""Small shop tables built inside tests. All names, emails and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockroom.sources.schemas import READ_SCHEMAS
from stockroom.sources.tables import Shop

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)


def ts(day: int = 0, hours: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=day, hours=hours)


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, name, rows):
    schema = READ_SCHEMAS[name]
    cols = schema.fieldNames()
    data = [tuple(r.get(c) for c in cols) if isinstance(r, dict) else tuple(r) for r in rows]
    return spark.createDataFrame(data, schema)


def make_shop(spark, **tables) -> Shop:
    """A shop whose tables are the given rows; missing tables are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in READ_SCHEMAS}
    return Shop(spark, None, frames)


def catalog(n_products=5, inactive=(), price=10):
    cats = [{"category_id": 1, "name": "Outdoor", "created_at": T0}]
    prods = [{"product_id": i, "category_id": 1, "sku": f"OUTD-{i:06d}", "name": f"Item {i}", "price": D(price),
              "is_active": i not in inactive, "created_at": T0} for i in range(1, n_products + 1)]
    depots = [{"warehouse_id": w, "code": f"WH{w:02d}", "name": f"Depot {w}", "city": "Town", "country_code": "FI",
               "is_active": w != 3, "created_at": T0} for w in (1, 2, 3)]
    return {"product_categories": cats, "catalog_products": prods, "depots": depots}


def customers(n=3):
    return [{"customer_id": i, "email": f"user{i}@example.test", "first_name": "Ann", "last_name": "Lee",
             "created_at": T0} for i in range(1, n + 1)]
