"""Clubs with like taste: correlation of the books that two clubs both rated, over all pairs of clubs.

Clubs are dealt into blocks, and each two blocks are compared in one task: books that many clubs rated by matrix products, all
others by the pairs of clubs that share them.  Only a club's best matches leave a task, so the pairs themselves are never written or shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialise

BLOCK_CLUBS = 2048
LEAST_BLOCKS, LEAST_CLUBS = 8, 256
PART_BOOKS = 4096
PART_PAIRS = 1 << 22
# A book is multiplied as a column of a matrix when this share of all pairs of clubs has it in common; below, its pairs are added one by one.
DENSE = 1 / 128


def pair_sums(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...], sizes: tuple[int, int]) -> np.ndarray:
    """For every pair of clubs, the sums over their common books of 1, x, y, x * x, y * y and x * y.

    Each side holds the club's number, the book's column and the value of every rating, sorted by column; every column occurs on both sides.
    """
    sums = np.zeros((6, *sizes))
    (club_x, book_x, x), (club_y, book_y, y) = one, other
    if not len(book_x):
        return sums
    n_x, n_y = np.bincount(book_x), np.bincount(book_y)
    dense = n_x * n_y > DENSE * sizes[0] * sizes[1]
    column = np.cumsum(dense) - 1
    for start in range(0, int(dense.sum()), PART_BOOKS):
        width = min(PART_BOOKS, int(dense.sum()) - start)
        sides = []
        for clubs, books, values, size in ((club_x, book_x, x, sizes[0]), (club_y, book_y, y, sizes[1])):
            part = dense[books] & (column[books] >= start) & (column[books] < start + width)
            rated = np.zeros((size, width))
            value = rated.copy()
            place = clubs[part], column[books[part]] - start
            rated[place], value[place] = 1, values[part]
            sides.append((rated, value, value ** 2))
        (rated_x, value_x, square_x), (rated_y, value_y, square_y) = sides
        for total, a, b in zip(sums, (rated_x, value_x, rated_x, square_x, rated_x, value_x), (rated_y, rated_y, value_y, rated_y, square_y, value_y)):
            total += a @ b.T
    begin = np.cumsum(n_y) - n_y
    some = np.flatnonzero(~dense[book_x])
    ends = np.cumsum(n_y[book_x[some]])
    for part in np.split(some, np.searchsorted(ends, np.arange(PART_PAIRS, ends[-1] if len(ends) else 0, PART_PAIRS))):
        times = n_y[book_x[part]]
        at_x = np.repeat(part, times)
        at_y = np.arange(len(at_x)) + np.repeat(begin[book_x[part]] - np.cumsum(times) + times, times)
        pair, a, b = club_x[at_x] * sizes[1] + club_y[at_y], x[at_x], y[at_y]
        for total, weight in zip(sums, (None, a, b, a * a, b * b, a * b)):
            total += np.bincount(pair, weight, sizes[0] * sizes[1]).reshape(sizes)
    return sums


def best_of_rows(clubs: np.ndarray, others: np.ndarray, shared: np.ndarray, corr: np.ndarray, listed: int) -> pa.Table:
    """The best ``listed`` columns of each row; pairs that can't be compared have a ``corr`` of minus infinity."""
    fits = corr > -np.inf
    if len(others) > listed:
        fits &= corr >= np.partition(corr, len(others) - listed, axis=1)[:, len(others) - listed, None]
    row, column = np.nonzero(fits)
    order = np.lexsort((others[column], -shared[row, column], -corr[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < listed
    row, column = row[kept], column[kept]
    return pa.table({"club_id": clubs[row], "other_club_id": others[column], "n_shared": shared[row, column].astype(np.int64), "corr": corr[row, column]})


def best_matches(rows: pa.Table, least_shared: int, listed: int) -> pa.Table:
    """The best ``listed`` matches of each club in ``rows``, which hold the values of one block, or of two to be compared with each other."""
    club, book, value, block = (rows.column(c).to_numpy() for c in ("club_id", "book_id", "value", "block"))
    blocks = block.min(), block.max()
    common = np.intersect1d(*(np.unique(book[block == b]) for b in blocks))
    clubs, sides = [], []
    for b in blocks:
        some = np.flatnonzero((block == b) & np.isin(book, common))
        some = some[np.argsort(book[some], kind="stable")]
        found, at = np.unique(club[some], return_inverse=True)
        clubs.append(found)
        sides.append((at, np.searchsorted(common, book[some]), value[some] - 3))
    shared, x, y, xx, yy, xy = pair_sums(*sides, (len(clubs[0]), len(clubs[1])))
    spread_x, spread_y = shared * xx - x ** 2, shared * yy - y ** 2
    least = 1e-12 * shared ** 2
    fits = (shared >= least_shared) & (spread_x > least) & (spread_y > least)
    corr = np.divide(shared * xy - x * y, np.sqrt(np.abs(spread_x * spread_y)), out=np.zeros_like(shared), where=fits)
    if blocks[0] == blocks[1]:
        np.fill_diagonal(fits, False)
        corr = (corr + corr.T) / 2
    corr = np.where(fits, np.round(corr, 6) + 0.0, -np.inf)
    found = best_of_rows(clubs[0], clubs[1], shared, corr, listed)
    return found if blocks[0] == blocks[1] else pa.concat_tables([found, best_of_rows(clubs[1], clubs[0], shared.T, corr.T, listed)])


def similar_clubs(combined: DataFrame, least_shared: int = 10, listed: int = 10, block_clubs: int = BLOCK_CLUBS) -> DataFrame:
    """For every club the ``listed`` others whose mean ratings of common books correlate best with its own.

    Clubs are comparable when they share ``least_shared`` rated books, on which each has different values.  Ties go to the
    club with more common books, then to the smaller id.  Every pair is compared, so nothing is missed; a task holds two blocks of clubs, one row a club and book.
    """
    values = materialise(combined.where("rating is not null and club_id is not null and book_id is not null").groupBy("club_id", "book_id").agg(F.avg("rating").alias("value")))
    clubs = values.select("club_id").distinct().count()
    blocks = max(-(-clubs // block_clubs), min(LEAST_BLOCKS, -(-clubs // LEAST_CLUBS)), 1)
    block = F.pmod(F.xxhash64("club_id"), F.lit(blocks))
    dealt = values.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    dealt = dealt.select(F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "club_id", "book_id", "value", "block")
    found = dealt.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high").applyInArrow(
        lambda rows: best_matches(rows, least_shared, listed), "club_id long, other_club_id long, n_shared long, corr double")
    order = Window.partitionBy("club_id").orderBy(F.desc("corr"), F.desc("n_shared"), "other_club_id")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= listed).select(
        "club_id", "position", "other_club_id", "n_shared", "corr")
