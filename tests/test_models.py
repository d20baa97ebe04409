"""Test model quality on holdout data and check that training is free of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from lendlake.models import suggestions
from lendlake.models.categories import predict_book_category
from lendlake.models.demand import branch_demand_forecast
from lendlake.models.risks import damage_risk, late_return_risk, member_lapse_risk
from lendlake.models.segments import member_segments
from lendlake.models.suggestions import recommend_titles
from lendlake.networks.readers import reading_lists
from lendlake.operators.communities import communities
from lendlake.sources import Tables, Warehouse, load
from lendlake.sources.scratch import materialize
from lendlake.statements import load_statement
from tests.support import assert_rows, write_dataset, query, rows_of, sample_data_path

LOANS_SQL = f"({load_statement('reports/loan_returns')}) l"

LABEL_QUERIES = {
    late_return_risk: f"""
        SELECT issued_id, NOT coalesce(return_date <= issued_date + 30, false) FROM {LOANS_SQL}
        WHERE issued_date BETWEEN '2024-07-01' AND '2024-10-15'""",
    damage_risk: f"""
        SELECT issued_id, EXISTS (FROM damage_reports d WHERE d.issued_id = l.issued_id)
        FROM {LOANS_SQL} WHERE return_date BETWEEN '2024-07-01' AND '2024-11-15'""",
    member_lapse_risk: """
        SELECT member_id, NOT bool_or(issued_date BETWEEN '2024-04-01' AND '2024-11-15')
        FROM members JOIN issued_status ON issued_member_id = member_id
        GROUP BY member_id HAVING bool_or(issued_date BETWEEN '2023-08-01' AND '2024-03-31')""",
}


@pytest.fixture(params=["sample", "odd"])
def source(request, odd_source):
    return odd_source if request.param == "odd" else sample_data_path("sf0.1")


def reported(spark, output: str, job) -> dict:
    return Warehouse(spark, output).read(f"{job.__name__}_quality").first().asDict()


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize(
    ("job", "least_auc"),
    [(late_return_risk, 0.64), (damage_risk, 0.62), (member_lapse_risk, 0.62)],
)
def test_risk_models_meet_min_auc_on_holdout(spark, output, job, least_auc):
    source = sample_data_path("sf0.1")
    scored_df = job(spark, source, output)
    assert_rows(scored_df.drop("risk"), query(source, LABEL_QUERIES[job]).fetchall())
    _, scores, labels = zip(*rows_of(scored_df), strict=True)
    auc = area_under_curve(scores, labels)
    assert auc >= least_auc
    assert reported(spark, output, job)["auc"] == pytest.approx(auc, abs=1e-9)
    if job is damage_risk:
        assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.02)


def drop_future_data(job, tables: Tables) -> Tables:
    if job is late_return_risk:
        return tables.replacing(
            return_status=tables.returns.where("return_date < '2024-07-01'"),
            books=tables.books.withColumn("status", lit("no")),
        )
    if job is damage_risk:
        past_returns_df = tables.returns.where("return_date < '2024-07-01'")
        reports_df = tables["damage_reports"].join(
            past_returns_df, "issued_id", "left_semi"
        )
        return tables.replacing(damage_reports=reports_df)
    return tables.replacing(
        issued_status=tables.loans.where("issued_date < '2024-04-01'")
    )


@pytest.mark.parametrize("job", LABEL_QUERIES)
def test_risk_models_have_no_label_leakage_on_edge_cases(spark, odd_source, job):
    tables = load(spark, odd_source)
    scored_df = job(spark, tables)
    assert_rows(
        scored_df.drop("risk"), query(odd_source, LABEL_QUERIES[job]).fetchall()
    )
    scores = rows_of(scored_df, *scored_df.columns[:2])
    assert scores and all(0 <= score <= 1 for _, score in scores)
    assert_rows(
        job(spark, drop_future_data(job, tables)).select(scored_df.columns[:2]), scores
    )


def test_recommendations_are_unread_complete_and_beat_popularity_baseline(
    spark, source, output
):
    loans = query(
        source,
        """SELECT member_id, issued_book_name, issued_date < '2024-07-01'
        FROM members JOIN issued_status ON issued_member_id = member_id
        WHERE issued_book_name IS NOT NULL AND issued_date IS NOT NULL""",
    )
    history, holdout, readers, recommended = (
        defaultdict(cls) for cls in (set, set, set, list)
    )
    for member, title, is_history in loans.fetchall():
        (history if is_history else holdout)[member].add(title)
        if is_history:
            readers[title].add(member)
    for member, *recommendation in rows_of(recommend_titles(spark, source, output)):
        recommended[member].append(recommendation)

    assert recommended.keys() == history.keys()
    ranked_titles = sorted(readers, key=lambda title: (-len(readers[title]), title))
    hits = baseline_hits = 0
    for member, seen in history.items():
        ranks, titles, scores = zip(*recommended[member], strict=True)
        expected_count = min(10, len(ranked_titles) - len(seen))
        assert list(ranks) == list(range(1, expected_count + 1))
        assert (
            len({title for title in titles if title in readers} - seen)
            == expected_count
        )
        assert list(scores) == sorted(scores, reverse=True)
        popular = [
            title for title in ranked_titles[: len(seen) + 10] if title not in seen
        ][:10]
        hits += bool(holdout[member].intersection(titles))
        baseline_hits += bool(holdout[member].intersection(popular))
    expected_metrics = {
        "members": len(history),
        "hits": hits,
        "baseline_hits": baseline_hits,
    }
    assert reported(spark, output, recommend_titles) == expected_metrics
    assert len(history) < 10_000 or hits >= 1.5 * baseline_hits


def test_recommendation_count_is_capped_by_unread_titles(spark, tmp_path):
    pairs = [("all", title) for title in "ABC"] + [("some", "A"), ("stranger", "D")]
    loans = [(f"L{n}", *pair, date(2024, 1, 1)) for n, pair in enumerate(pairs)]
    source = write_dataset(
        tmp_path, members=[("all",), ("some",), ("none",)], issued_status=loans
    )
    recommended = rows_of(
        recommend_titles(spark, source), "member_id", "place", "title"
    )
    assert recommended == [("some", 1, "B"), ("some", 2, "C")]


def test_recommends_top_titles_for_any_history_size_with_bounded_intermediate_rows(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    sizes = [60, 57, 30, 7, *(rng.randint(1, 6) for _ in range(80))]
    history = {
        f"M{n}": {f"T{t}" for t in rng.sample(range(60), k)}
        for n, k in enumerate(sizes)
    }
    pairs = [(member, title) for member, titles in history.items() for title in titles]
    loans = [(f"L{n}", *pair, date(2024, 1, 1)) for n, pair in enumerate(pairs)]
    source = write_dataset(
        tmp_path, members=[(member,) for member in history], issued_status=loans
    )
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(suggestions, "materialize", materialize_spy)
    monkeypatch.setattr(suggestions, "_PAGE", 16)
    recommended_df = recommend_titles(spark, source, passes=1)

    tables = load(spark, source)
    family = reading_lists(tables.loans, tables.members)
    assignments_df, _ = communities(family, 1, min_gain=0)
    community = dict(
        rows_of(assignments_df.join(family.sets, "set_id"), "set_key", "community")
    )
    totals = Counter(title for _, title in pairs)
    counts = Counter((community[member], title) for member, title in pairs)
    expected = []
    for member, seen in history.items():
        scores = {
            t: counts[community[member], t] + totals[t] / (len(history) + 1)
            for t in totals
        }
        top_titles = sorted(
            scores.keys() - seen, key=lambda title: (-scores[title], title)
        )[:10]
        expected += [
            (member, rank, t, scores[t]) for rank, t in enumerate(top_titles, 1)
        ]
    assert_rows(recommended_df, expected)
    assert max(row_counts) < 2 * len(history)


def test_segments_do_not_depend_on_partitioning(spark, scattered):
    source = sample_data_path("sf0.01")
    assert_rows(
        member_segments(scattered, source), rows_of(member_segments(spark, source))
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, tmp_path):
    loans = [(f"L{member}", member, None, None, "K1") for member in "abc"]
    source = write_dataset(
        tmp_path,
        members=zip("abc"),
        books=[("K1", None, "Poetry")],
        issued_status=loans,
    )
    segments_df = member_segments(spark, source).drop("member_id").distinct()
    assert rows_of(segments_df, "loans", "distance") == [(1, 0.0)]


def test_category_prediction_handles_missing_text_or_training_data(spark, tmp_path):
    books = [("K10", "Odes", "Poetry"), ("K2", None, None)]
    columns = ("predicted_category", "confidence")
    no_training_source = write_dataset(tmp_path / "alone", books=books)
    assert (
        rows_of(predict_book_category(spark, no_training_source), *columns)
        == [(None, None)] * 2
    )
    training_source = write_dataset(
        tmp_path / "taught", books=[*books, ("K3", None, "Travel")]
    )
    assert (
        rows_of(predict_book_category(spark, training_source), *columns)
        == [("Travel", 1.0)] * 3
    )


def test_segmentation_separates_members_differing_only_in_rare_categories(
    spark, tmp_path
):
    pairs = [(f"broad {member}", book) for member in range(6) for book in range(300)]
    pairs += [
        (f"niche {book} {member}", book)
        for book in (300, 301, 302)
        for member in range(3)
    ]
    source = write_dataset(
        tmp_path,
        members=zip({member for member, _ in pairs}),
        books=[(f"K{book}", None, f"Category {book}") for book in range(303)],
        issued_status=[
            (f"{member} {book}", member, None, None, f"K{book}")
            for member, book in pairs
        ],
    )
    assignments = rows_of(member_segments(spark, source), "segment", "distance")
    assert (
        len(dict(assignments)) == 4
        and max(distance for _, distance in assignments) < 1e-6
    )


def test_single_class_labels_produce_constant_risk(spark, tmp_path):
    days = [date(2023, 1, 1)] * 3 + [date(2024, 8, 1)]
    source = write_dataset(
        tmp_path, issued_status=[(f"L{n}", None, None, d) for n, d in enumerate(days)]
    )
    assert rows_of(late_return_risk(spark, source)) == [("L3", 0.8, True)]


def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, source, output
):
    counts = query(
        source,
        """SELECT member_id, category FROM members
        JOIN issued_status ON issued_member_id = member_id JOIN books ON isbn = issued_book_isbn
        WHERE category IS NOT NULL""",
    ).df()
    counts = pd.crosstab(counts.member_id, counts.category)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = member_segments(spark, source, output).toPandas()
    segments = segments.set_index("member_id").sort_index()
    assert segments.loans.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments.segment) <= set(range(8))
    assert segments.segment.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    centroids = profiles.groupby(segments.segment).transform("mean")
    assert np.allclose(
        segments.distance, np.linalg.norm(profiles - centroids, axis=1), atol=1e-6
    )
    assert (segments.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    shares_df = (
        Warehouse(spark, output).read("segment_centres").groupBy("segment").sum("share")
    )
    assert_rows(shares_df, [(segment, 1.0) for segment in set(segments.segment)])


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, source, output):
    sql = f"SELECT branch_id, issued_date, count(*) FROM ({load_statement('reports/branch_loans')})"
    daily_loans = {
        (b, day): n for b, day, n in query(source, f"{sql} GROUP BY ALL").fetchall()
    }
    tables = load(spark, source)
    rows = rows_of(branch_demand_forecast(spark, tables, output))
    assert len(rows) == 28 * tables.branch.count()
    error = baseline_error = 0
    for branch, day, forecast, actual in rows:
        assert forecast >= 0 and actual == daily_loans.get((branch, day), 0)
        same_weekday = date(2024, 10, 11 + (day - date(2024, 10, 18)).days % 7)
        error += (forecast - actual) ** 2
        baseline_error += (daily_loans.get((branch, same_weekday), 0) - actual) ** 2
    assert error <= 0.9 * baseline_error
    expected_metrics = {
        "squared_error": error,
        "baseline_squared_error": baseline_error,
    }
    assert reported(spark, output, branch_demand_forecast) == pytest.approx(
        expected_metrics
    )
    history = tables.replacing(
        issued_status=tables.loans.where("issued_date < '2024-10-18'")
    )
    assert_rows(
        branch_demand_forecast(spark, history).drop("actual"), [row[:3] for row in rows]
    )


def test_predicts_holdout_categories_without_label_leakage(spark, source, output):
    tables = load(spark, source)
    predictions_df = predict_book_category(spark, tables, output)
    rows = rows_of(predictions_df)
    train_labels = {label for _, label, held_out, *_ in rows if not held_out} - {None}
    assert len(rows) == tables.books.count()
    assert all(
        pred in train_labels and 0 <= confidence <= 1 for *_, pred, confidence in rows
    )
    is_correct = [
        pred == label for _, label, held_out, pred, _ in rows if held_out and label
    ]
    metrics = reported(spark, output, predict_book_category)
    assert metrics["accuracy"] == pytest.approx(np.mean(is_correct))
    assert len(is_correct) < 200 or np.mean(is_correct) >= 0.75
    masked_category = when(col("isbn").endswith("0"), "Secret").otherwise(
        col("category")
    )
    masked_tables = Tables.of(
        books=tables.books.withColumn("category", masked_category)
    )
    masked_predictions_df = predict_book_category(spark, masked_tables)
    assert_rows(
        masked_predictions_df.drop("category"), rows_of(predictions_df.drop("category"))
    )


@pytest.mark.parametrize(
    "job",
    [
        *LABEL_QUERIES,
        recommend_titles,
        member_segments,
        branch_demand_forecast,
        predict_book_category,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()
