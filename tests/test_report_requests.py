"""A batch of logged report requests gives, per request, what the single report gives."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from stockroom.functions.range_tops import PRODUCT_PARTS, top_products


def test_only_the_best_of_each_part_of_the_products_are_passed_on(spark):
    draw, day0 = random.Random(3), dt.date(1970, 1, 1)
    for least_units in (1, -1):
        sales = {(p, d): (draw.randint(least_units, 4), draw.randint(1, 3)) for p in range(3000) for d in draw.sample(range(20), 3)}
        daily = spark.createDataFrame([(p, d, u, r) for (p, d), (u, r) in sales.items()], "product_id long, day int, units long, revenue int")
        asked = [(0, 19, 5), (4, 4, 3), (7, 12, 2), (30, 40, 9)]
        ranges = spark.createDataFrame([(day0 + dt.timedelta(a), day0 + dt.timedelta(b), n) for a, b, n in asked], "start date, end date, most int")
        found = top_products(ranges, daily.withColumn("revenue", F.col("revenue").cast("decimal(22,2)"))).collect()
        for a, b, most in asked:
            sums = {}
            for (p, d), (u, r) in sales.items():
                if a <= d <= b:
                    sums[p] = tuple(map(sum, zip(sums.get(p, (0, 0)), (u, r))))
            best = sorted((-u, -r, p) for p, (u, r) in sums.items())[:most]
            mine = [(-r.units_sold, -r.revenue, r.product_id) for r in found if (r.start - day0).days == a]
            assert sorted(mine)[:most] == best
            assert len(mine) <= most * PRODUCT_PARTS
