"""Best sellers of many date ranges in one pass, from running totals per product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products are dealt out to so many parts, each of which finds its best for every range.
PRODUCT_PARTS = 32
# More ranges than this are dealt out too, which bounds the best products that one task holds.
RANGES_PER_PART = 50_000
# Running totals of so many products are compared for so many ranges at a time.
PRODUCTS_AT_ONCE, RANGES_AT_ONCE = 512, 256
# Money is summed in two whole numbers, the upper one counting so many cents.
CENTS_PER_UPPER = 10 ** 9
NOT_SOLD = np.iinfo(np.int64).min


class _Best:
    """The best products so far of each range, and the fewest units that a further one needs."""

    def __init__(self, most: np.ndarray, least: int):
        self.most, self.least = most, np.full(len(most), least, np.int64)
        self.rows = np.zeros((5, 0), np.int64)  # range, units, upper and lower money, product
        self.found: list[np.ndarray] = []
        self.waiting = 0

    def add(self, *columns: np.ndarray) -> None:
        self.found.append(np.stack(columns))
        self.waiting += len(columns[0])
        if self.waiting > self.most.sum():
            self.trim()

    def trim(self) -> None:
        rows = np.concatenate([self.rows, *self.found], axis=1)
        of, units, upper, lower, product = rows
        rows = rows[:, np.lexsort((product, -lower, -upper, -units, of))]
        first = np.searchsorted(rows[0], np.arange(len(self.most)))
        rank = np.arange(rows.shape[1]) - first[rows[0]]
        last = rank == self.most[rows[0]] - 1
        self.least[rows[0, last]] = rows[1, last]
        self.rows, self.found, self.waiting = rows[:, rank < self.most[rows[0]]], [], 0


def best_of_ranges(ranges: pa.Table, sold: pa.Table) -> pa.Table:
    """For each range (start, end, most) its ``most`` best products among the daily sales ``sold``."""
    ranges = ranges.select(["start", "end", "most"]).sort_by("most")
    start, end = (ranges[c].cast(pa.int32()).to_numpy() for c in ("start", "end"))
    sold = sold.sort_by("product_id")
    product, day, units, upper, lower = (sold[c].to_numpy() for c in ("product_id", "day", "units", "upper", "lower"))
    ids, first = np.unique(product, return_index=True)
    first = np.append(first, len(product))
    returns = len(units) and units.min() < 1  # else a product without units was not sold
    best = _Best(ranges["most"].to_numpy().astype(np.int64), NOT_SOLD + 1 if returns else 1)
    for at in range(0, len(ids), PRODUCTS_AT_ONCE):
        some = ids[at:at + PRODUCTS_AT_ONCE]
        rows = slice(first[at], first[at + len(some)])
        days, row = np.unique(day[rows], return_inverse=True)
        column = np.searchsorted(some, product[rows])

        def totals(values) -> np.ndarray:
            table = np.zeros((len(days) + 1, len(some)), np.int64)
            table[row + 1, column] = values
            return table.cumsum(axis=0)

        t_units, t_upper, t_lower = totals(units[rows]), totals(upper[rows]), totals(lower[rows])
        t_days = totals(1) if returns else None
        if np.abs(t_units).max() < 1 << 30 and not returns:
            t_units = t_units.astype(np.int32)
        before, upto = np.searchsorted(days, start), np.searchsorted(days, end, "right")
        for low in range(0, len(start), RANGES_AT_ONCE):
            these = slice(low, low + RANGES_AT_ONCE)
            a, b, most = before[these], upto[these], int(best.most[these].max())
            sums = t_units[b] - t_units[a]
            if returns:
                sums[t_days[b] == t_days[a]] = NOT_SOLD
            least = best.least[these]
            hits = np.flatnonzero(sums >= least.astype(sums.dtype)[:, None])
            if len(hits) > 2 * most * len(a) and most < len(some):
                np.maximum(least, np.partition(sums, len(some) - most, axis=1)[:, len(some) - most], out=least)
                hits = np.flatnonzero(sums >= least.astype(sums.dtype)[:, None])
            if len(hits):
                of, which = np.divmod(hits, len(some))
                money = t_lower[b[of], which] - t_lower[a[of], which]
                best.add(of + low, sums[of, which].astype(np.int64), t_upper[b[of], which] - t_upper[a[of], which] + money // CENTS_PER_UPPER,
                         money % CENTS_PER_UPPER, some[which])
    best.trim()
    of, *values = best.rows
    found = ranges.take(pa.array(of))
    for name, value in zip(("units_sold", "upper", "lower", "product_id"), values):
        found = found.append_column(name, pa.array(value))
    return found


def top_products(ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """Candidates for the best sellers of each range: start, end, most, product_id, units_sold, revenue.

    ``ranges`` has distinct (start, end, most), ``daily`` the units and revenue per product and day (days
    since 1970). Each part of the products gives its ``most`` best for every range, so the best of all are
    among them, and what is passed on does not grow with the number of products.
    """
    parts = -(-ranges.count() // RANGES_PER_PART) or 1
    key, tasks = ["range_part", "product_part"], 4 * parts * PRODUCT_PARTS
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cents = (F.col("revenue") * 100).cast("decimal(24,0)")
    upper = F.floor(cents / CENTS_PER_UPPER).cast("long")
    sold = daily.select("product_id", "day", "units", upper.alias("upper"), F.pmod(cents, F.lit(CENTS_PER_UPPER)).cast("long").alias("lower"),
                        F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_PARTS)).cast("int").alias("product_part"), each(parts).alias("range_part"))
    asked = ranges.select("start", "end", "most", F.pmod(F.xxhash64("start", "end"), F.lit(parts)).cast("int").alias("range_part"),
                          each(PRODUCT_PARTS).alias("product_part"))
    # A set number of partitions keeps small groups, which still take long, in tasks of their own.
    found = asked.repartition(tasks, *key).groupBy(*key).cogroup(sold.repartition(tasks, *key).groupBy(*key)).applyInArrow(
        best_of_ranges, "start date, end date, most int, units_sold bigint, upper bigint, lower bigint, product_id bigint")
    whole = F.col("upper").cast("decimal(20,0)") * F.lit(CENTS_PER_UPPER).cast("decimal(10,0)") + F.col("lower")
    return found.select("start", "end", "most", "product_id", "units_sold", (whole * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(22,2)").alias("revenue"))
