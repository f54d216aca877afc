"""Predicted ratings, quartiles by decade, reading lists and the published dashboard."""

from __future__ import annotations

import random
import statistics
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelspark.operators import similar_clubs as clubs
from panelspark.operators.quantiles import box_stats
from panelspark.operators.similar_clubs import similar_clubs
from panelspark.plans import jobs, publish
from panelspark.plans.books_sql import DECADE_RATING_BOX_STATS_SQL, NEXT_READS_SQL, SIMILAR_CLUBS_SQL
from panelspark.plans.predictions import predict_unrated
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck


def test_predictions_beat_the_raters_mean(spark, small_dir):
    rows = jobs.ingest_library_exports(spark, small_dir).select("rater_id", "book_id", "rating").toPandas()
    found = jobs.predict_unrated(spark, small_dir).toPandas()
    rated = rows[rows.rating.between(1, 5)]
    held_out = (rated.rater_id + rated.book_id) % 10 == 0
    assert len(found) == held_out.sum() + rows.rating.isna().sum() and found.predicted.between(1, 5).all()
    learned, test = rated[~held_out], found[found.is_test]
    plain = test.rater_id.map(learned.groupby("rater_id").rating.mean()).fillna(learned.rating.mean())
    error = ((test.rating - test.predicted) ** 2).mean() ** 0.5
    assert len(test) == held_out.sum() >= 300 and error < 0.95 * ((test.rating - plain) ** 2).mean() ** 0.5


def test_held_out_ratings_change_nothing(spark):
    # Made-up ratings; book 10 of rater 10 is held out, so its value must not matter.
    def predicted(value):
        rows = [(r, b, value if (r, b) == (10, 10) else None if b == 3 else float(1 + (r * b) % 5)) for r in range(8, 14) for b in (3, 10, 15, 21)] + [(99, 77, None)]
        return {(r["rater_id"], r["book_id"]): round(r["predicted"], 9) for r in predict_unrated(spark.createDataFrame(rows, "rater_id long, book_id long, rating double")).collect()}

    assert predicted(1.0) == predicted(5.0) and (99, 77) in predicted(1.0)


@pytest.mark.parametrize("sizes", [[1, 2, 3, 4, 5, 101]])
def test_quartiles_of_groups(spark, sizes):
    draw = random.Random(1)
    groups = {g: [draw.choice([1.0, 2.5, 4.0, draw.random()]) for _ in range(n)] for g, n in enumerate(sizes)}
    rows = [(g, v, i) for g, values in groups.items() for i, v in enumerate(values)] + [(0, None, 9), (77, None, 1)]
    found = {r["g"]: r for r in box_stats(spark.createDataFrame(rows, "g int, v double, k int"), "g", "v", "k").collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        ordered = sorted(values)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            at = min(max(len(values) * p + 0.5, 1), len(values))
            low, high = ordered[int(at) - 1], ordered[min(int(at), len(values) - 1)]
            assert found[g][name] == pytest.approx(low + (at - int(at)) * (high - low))
        assert found[g]["mean_value"] == pytest.approx(statistics.fmean(values)) and found[g]["n"] == len(values)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(jobs.decade_rating_box_stats, DECADE_RATING_BOX_STATS_SQL), (jobs.next_reads, NEXT_READS_SQL), (jobs.similar_clubs, SIMILAR_CLUBS_SQL)], ids=["decades", "next_reads", "similar_clubs"])
def test_book_questions_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_similar_clubs_do_not_depend_on_blocks(spark, small_dir):
    combined = jobs.ingest_library_exports(spark, small_dir)
    whole = similar_clubs(combined)
    assert whole.count() and rows_of_spark(similar_clubs(combined, block_clubs=7)) == rows_of_spark(whole)
    assert similar_clubs(combined.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [0, 0.05, 2])
def test_sums_over_common_books(monkeypatch, dense):
    # Made-up ratings of two blocks of clubs, some books rated by nearly all and some by few.
    monkeypatch.setattr(clubs, "DENSE", dense)
    monkeypatch.setattr(clubs, "PART_BOOKS", 3)
    monkeypatch.setattr(clubs, "PART_PAIRS", 20)
    draw = np.random.default_rng(3)
    sides = [np.where(draw.random((n, 12)) < np.linspace(0.1, 1, 12), draw.integers(-2, 3, (n, 12)), np.nan) for n in (9, 14)]
    sides = [np.where(np.isnan(s).all(0), 1, s) for s in sides]
    x, y = np.nan_to_num(sides[0]), np.nan_to_num(sides[1])
    a, b = (1.0 - np.isnan(s) for s in sides)
    want = [a @ b.T, x @ b.T, a @ y.T, x ** 2 @ b.T, a @ (y ** 2).T, x @ y.T]
    flat = []
    for side in sides:
        book, club = np.nonzero(~np.isnan(side.T))
        flat.append((club, book, side[club, book]))
    assert np.allclose(clubs.pair_sums(*flat, (9, 14)), want)


def test_books_of_one_club_cost_no_matrix_columns(monkeypatch):
    # Made-up ratings: 20 common books and 5,000 that only one club knows.
    seen = []
    compare = clubs.pair_sums
    monkeypatch.setattr(clubs, "pair_sums", lambda one, other, sizes: seen.append(len(set(one[1]))) or compare(one, other, sizes))
    rows = [(c, b, float((b * (c + 1)) % 5), c % 2) for c in range(4) for b in [*range(20), *range(100 + 5000 * c, 5100 + 5000 * c)]]
    found = clubs.best_matches(pa.table(dict(zip(("club_id", "book_id", "value", "block"), map(list, zip(*rows))))), 10, 10)
    assert seen == [20] and set(found["n_shared"].to_pylist()) <= {20}


def test_dashboard_is_published_as_a_whole(spark, tiny_dir, scratch):
    found = {r["dataset"]: r for r in jobs.publish_dashboard(spark, tiny_dir, scratch).collect()}
    assert len(found) == len(jobs.DASHBOARD_TABLES)
    for name in ("ranking_table", "correlation_matrix"):
        table = publish.read_published(spark, scratch, name)
        want = getattr(jobs, name)(spark, tiny_dir)
        assert rows_of_spark(table) == rows_of_spark(want)
        assert (found[name]["n_rows"], found[name]["n_clubs"]) == (want.count(), want.select("club_id").distinct().count())


def test_publishing_stores_no_combined_rows(spark, tiny_dir, scratch, monkeypatch):
    stored = []
    keep = jobs.materialise
    monkeypatch.setattr(jobs, "materialise", lambda rows: stored.append(rows.columns) or keep(rows))
    jobs.publish_dashboard(spark, tiny_dir, scratch)
    assert stored and not any("source_file" in columns for columns in stored)


def test_a_stopped_run_leaves_the_old_tables(spark, scratch):
    def table(value):
        return lambda: spark.range(1).select(F.lit(value).alias("club_id"))

    def broken():
        raise RuntimeError("stopped")

    publish.publish(spark, {"a": table(1), "b": table(1)}, scratch)
    with pytest.raises(RuntimeError):
        publish.publish(spark, {"a": table(2), "b": broken}, scratch)
    assert publish.read_published(spark, scratch, "a").first()[0] == 1
    publish.publish(spark, {"a": table(3), "b": table(3)}, scratch)
    assert publish.read_published(spark, scratch, "a").first()[0] == 3 and publish.published(spark, scratch).count() == 2


def test_dashboard_tables_are_computed_side_by_side(spark, scratch):
    both = Barrier(2, timeout=60)

    def table():
        both.wait()
        return spark.createDataFrame([(1,)], "club_id long")

    got = publish.publish(spark, {"a": table, "b": table}, scratch)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, 1), ("b", 1, 1)]
