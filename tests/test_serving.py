"""Tests for pages served from precomputed results and the jobs that publish them."""

import csv
import io
from statistics import fmean

import pytest

from segmentry.errors import MissingInputError
from segmentry.operators.common.sizing import create_local_df
from segmentry.operators.recommending.promotions import best_unowned_bundles
from segmentry.plans.dashboard import explorer, pages, serving
from segmentry.plans.recommendations import lists
from segmentry.plans.recommendations.promotions import segment_campaign_offers
from segmentry.plans.segments.retraining import retrain_from_uploads
from segmentry.sources.files import read_csv
from tests import made_up
from tests.comparing import query, run_reference_sql

CSV_HEADER = "UserID,CourseID,CourseCategory,CourseType,CourseLevel,CourseRating,PeerPopularity,RecommendationScore"


def to_tuples(table, columns=None):
    return [
        tuple(row.values())
        for row in table.select(columns or table.column_names).to_pylist()
    ]


def test_later_purchases_only_affect_history_rows_in_lookup(spark, tmp_path):
    platform = made_up.make_worked_example()
    platform["enrollments"] += [
        made_up.make_purchase_row("U1", "I4", "2025-12-01", 90_000)
    ] * 2
    requests = [
        (1, "explorer", "U1"),
        (1, "explorer", "U1"),
        (2, "explorer", "U9"),
        (3, "recommendations", "U2"),
    ]
    platform["dashboard_requests"] = [
        (*request, None, platform["enrollments"][0][4]) for request in requests
    ]
    platform["saved_searches"] = [(7, "Email", "^U5@")]
    assert sorted(
        serving.serve_stored_segments(
            spark, made_up.write_tables(tmp_path, platform)
        ).collect()
    ) == [
        (
            "request",
            1,
            "U1",
            "Name 1",
            20,
            "Female",
            "u1@x.example",
            "Deep Specialists",
            2,
            100,
            3.5,
            0.667,
            4,
        ),
        (
            "search",
            7,
            "U5",
            "Name 5",
            35,
            "Male",
            "u5@x.example",
            "Deep Specialists",
            0,
            0,
            0,
            0,
            0,
        ),
    ]


def test_recommendation_page_includes_lists_kpis_and_csv_download(
    spark, odd_dir, tmp_path
):
    page_rows = serving.recommendation_page(spark, odd_dir, str(tmp_path)).collect()
    requests = query(
        odd_dir,
        "SELECT DISTINCT request_id, user_id FROM dashboard_requests WHERE page_name ^@ 'recom'",
    )
    assert sorted(row[:2] for row in page_rows) == sorted(to_tuples(requests))
    reference_rows = (
        run_reference_sql(odd_dir, "recommend_on_request")
        .sort_by("list_rank")
        .to_pylist()
    )
    for row in page_rows:
        entries = [
            entry for entry in reference_rows if entry["request_id"] == row.request_id
        ]
        ratings, scores = (
            [e[name] for e in entries if e[name] is not None]
            for name in ("course_rating", "score")
        )
        assert (row.course_ids, row.recommendation_count) == (
            [entry["course_id"] for entry in entries],
            len(entries),
        )
        expected_kpis = (fmean(ratings), max(scores)) if ratings else (None, None)
        assert (row.avg_rating, row.top_score) == pytest.approx(expected_kpis)
        if not entries:
            assert row.download_name is None and row.download_csv is None
            continue
        header, *csv_rows = csv.reader(io.StringIO(row.download_csv, newline=""))
        assert (row.download_name, ",".join(header)) == (
            f"recommendations_{row.user_id}.csv",
            CSV_HEADER,
        )
        csv_columns = [
            name for name in entries[0] if name not in ("request_id", "list_rank")
        ]
        assert csv_rows == [
            ["" if entry[name] is None else str(entry[name]) for name in csv_columns]
            for entry in entries
        ]

    longest_list_row = max(page_rows, key=lambda row: row.recommendation_count)
    learner_page_df = serving.learner_page(
        spark,
        str(tmp_path),
        longest_list_row.user_id,
        longest_list_row.recommendation_count,
    )
    assert learner_page_df.first() == longest_list_row[1:]


def test_recommendation_outputs_do_not_overwrite_each_other(spark, tmp_path):
    platform = made_up.make_worked_example()
    out_dir = tmp_path / "out"
    platform["learner_clusters"].append(("../U1", 0))
    platform["dashboard_requests"] = [
        (1, "recommendations", "U3", 1, platform["enrollments"][0][4])
    ]
    data_dir = made_up.write_tables(tmp_path, platform)
    with pytest.raises(MissingInputError, match="recommendation_page"):
        serving.learner_page(spark, str(out_dir), "U1")

    lists.recommend_all_learners(spark, data_dir, str(out_dir))
    lists.recommend_on_request(spark, data_dir, str(out_dir))
    lists.recommend_for_learner(spark, data_dir, "U1", str(out_dir))
    serving.recommendation_page(spark, data_dir, str(out_dir))
    for user_id in ("U1", "../U1", "U6", "unknown"):
        serving.learner_page(
            spark, str(out_dir), user_id, top_n=1, download_dir=str(out_dir)
        )
    assert (
        read_csv(spark, f"{out_dir}/recommendations.csv", {"user_id": "string"}).count()
        == 23
    )
    downloads = {
        file.name: file.read_text().splitlines()[1:]
        for file in out_dir.glob("recommendations_*")
    }
    assert downloads == {
        "recommendations_U1.csv": ["U1,I2,Data,Paid,Advanced,5.0,2,0.8"],
        "recommendations_..%2FU1.csv": ["../U1,I2,Data,Paid,Advanced,5.0,2,0.8"],
    }


def test_finds_best_unowned_bundle_at_any_rank(spark):
    pairs = [("hot", f"C{n:03}", 900 - n) for n in range(700)] + [
        ("x", "z", 5),
        ("x", "y", 5),
    ]
    owned_by_user = {"none": [], "first": ["C000"], "hot": ["hot"], "all": ["hot", "x"]}
    learners = [
        (user_id, [{"course_id": course} for course in owned])
        for user_id, owned in owned_by_user.items()
    ]
    bundles_df = best_unowned_bundles(
        create_local_df(
            spark, learners, "user_id string, holdings array<struct<course_id string>>"
        ),
        create_local_df(
            spark, pairs, "course_a string, course_b string, shared_buyers bigint"
        ),
    )
    assert dict(bundles_df.collect()) == {
        "none": ["hot", "C000"],
        "first": ["hot", "C001"],
        "hot": ["x", "y"],
    }


def test_campaign_overwrites_all_previous_segment_partitions(
    spark, example_dir, tmp_path
):
    out_dir = tmp_path / "out"
    offers_df = segment_campaign_offers(spark, example_dir, str(out_dir))
    assert sorted(
        offers_df.select("user_id", "offer_kind", "course_ids").collect()
    ) == [
        ("U1", "bridge", ["I4"]),
        ("U2", "bridge", ["I4"]),
        ("U3", "general", ["I2"]),
        ("U4", "general", ["I5"]),
        ("U5", "general", ["I2"]),
        ("U6", "none", []),
    ]
    single_learner_dir = made_up.write_tables(
        tmp_path, {**made_up.make_worked_example(), "learner_clusters": [("U1", 7)]}
    )
    assert segment_campaign_offers(spark, single_learner_dir, str(out_dir)).first()[
        3:
    ] == ("certification", ["I4"])
    assert len(list(out_dir.glob("offers.parquet/segment_name=*"))) == 1


def test_explorer_is_offered_bundle_bought_by_peers(spark, tmp_path):
    platform = made_up.make_worked_example()
    platform["learner_clusters"] = [
        ("U1", 0),
        ("U2", 0),
        ("U3", 0),
        ("U4", 0),
        ("U5", 1),
    ]
    purchases = [
        (user_id, course_id, 0)
        for user_id in ("U1", "U2", "U3")
        for course_id in ("I1", "I5")
    ]
    purchases += [("U4", "I2", 0), ("U5", "I2", 900)]
    platform["enrollments"] = [
        made_up.make_purchase_row(*ids, "2024-01-01", amount)
        for *ids, amount in purchases
    ]
    offers_df = segment_campaign_offers(spark, made_up.write_tables(tmp_path, platform))
    assert sorted(
        offers_df.select("user_id", "offer_kind", "course_ids").collect()
    ) == [
        *((user_id, "general", ["I2"]) for user_id in ("U1", "U2", "U3")),
        ("U4", "bundle", ["I1", "I5"]),
        ("U5", "certification", ["I4"]),
    ]
