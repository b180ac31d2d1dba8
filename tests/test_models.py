"""Model tests: accuracy on held-out data and behavior on edge cases."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from forumweave.models.acceptance import accepted_answer_model
from forumweave.models.answer_time import answer_time_regression, fit_least_squares
from forumweave.models.duplicates import (
    find_similar_older_questions,
    duplicate_target_suggestions,
)
from forumweave.models.segments import FEATURE_COLUMNS, user_segments
from forumweave.models.tag_rules import mine_tag_rules
from forumweave.models.tagging import responder_tag_recommendations, tag_suggestions
from forumweave.models.topics import question_topics
from tests.building import (
    make_answer,
    at_hour,
    make_dataframe,
    make_question,
    write_folder,
)
from tests.comparing import reference_rows, collect_sorted, run_sql
from tests.oddities import generate_edge_case_tables

LATER = 50_000
CUTOFF = datetime(2024, 1, 1)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_regression_matches_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = np.array(
        [list(row.values()) for row in reference_rows(data_dir, "answer_time_examples")]
    )
    target = examples[:, 0]
    design_matrix = np.c_[np.ones(len(examples)), examples[:, 1:]]
    coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, target)
    actual = answer_time_regression(spark, data_dir).collect()
    assert [row.term for row in actual] == [
        "intercept",
        "log_reputation",
        "tag_count",
        "log_body_length",
    ]
    assert [row.coefficient for row in actual] == pytest.approx(coefficients)
    assert actual[0][2:] == (
        len(target),
        pytest.approx(1 - residual / target.var() / len(target)),
    )


@pytest.mark.parametrize(
    "columns", [("id", "3 * id + 1", "id % 3"), ("id", "id % 3", "0.1")]
)
def test_regression_returns_null_without_unique_solution(spark, columns):
    df = spark.range(9).selectExpr(*columns).toDF("a", "b", "y")
    assert (
        collect_sorted(fit_least_squares(df, "y", ["a", "b"]).drop("term"))
        == [(None, 9, None)] * 3
    )


def test_acceptance_model_meets_auc_threshold(spark, sample_data, store):
    predictions = accepted_answer_model(spark, sample_data, store.root).toPandas()
    positives, negatives = (
        predictions.probability[predictions.accepted == label].to_numpy()
        for label in (True, False)
    )
    assert np.sign(positives[:, None] - negatives).mean() / 2 + 0.5 >= 0.7
    assert not store.read("acceptance_model").isEmpty()


def test_acceptance_predictions_ignore_scores_holdout_labels_and_row_order(
    spark, odd_data, tmp_path
):
    tables = generate_edge_case_tables()
    holdout_ids = {
        post["id"]
        for post in tables["posts"]
        if post["post_type_id"] == 1
        and post["creation_date"] >= CUTOFF
        and post["accepted_answer_id"] is not None
    }
    modified_posts = [
        post
        | {"score": 0}
        | ({"accepted_answer_id": -7} if post["id"] in holdout_ids else {})
        for post in reversed(tables["posts"])
    ]
    modified_dir = write_folder(tmp_path, posts=modified_posts, users=tables["users"])
    baseline, actual = (
        collect_sorted(
            accepted_answer_model(spark, data_dir).select("answer_id", "probability")
        )
        for data_dir in (odd_data, modified_dir)
    )
    assert baseline == actual
    answer_ids = [
        p["id"]
        for p in modified_posts
        if p["post_type_id"] == 2 and p["parent_id"] in holdout_ids
    ]
    assert [id for id, probability in baseline if 0 <= probability <= 1] == sorted(
        answer_ids
    )


def test_tag_suggestions_meet_precision_threshold(spark, sample_data):
    suggestions = tag_suggestions(spark, sample_data).toPandas()
    assert suggestions.hit.mean() >= 0.4
    assert set(suggestions.groupby("question_id").tag.nunique()) == {3}


def test_tag_suggestions_use_full_body_and_fall_back_to_popular_tags(
    spark, tmp_path, either_size
):
    posts = [
        make_question(id, "|common|second|" if id % 2 else "|common|")
        for id in range(20)
    ]
    posts += [make_question(id, "|rare|", title="vacuum") for id in range(20, 23)]
    posts += [make_question(23, "|rarest|")]
    posts += [
        make_question(30, "|rare|new|", LATER, body="word " * 9000 + "<b>VACUUM</b>")
    ]
    posts += [make_question(31, None, LATER)]
    assert collect_sorted(
        tag_suggestions(spark, write_folder(tmp_path, posts=posts))
    ) == [
        (30, 1, "rare", True),
        (30, 2, "common", False),
        (30, 3, "second", False),
        (31, 1, "common", False),
        (31, 2, "second", False),
        (31, 3, "rare", False),
    ]


def test_tag_recommendations_outperform_random_baseline(spark, sample_data):
    recommendations_df = responder_tag_recommendations(spark, sample_data)
    interactions = run_sql(
        sample_data,
        """SELECT DISTINCT a.owner_user_id AS user_id, unnest(string_split(q.tags, '|')) AS tag,
                  a.creation_date < TIMESTAMP '2024-01-01' AS is_older
           FROM forum_posts a JOIN forum_posts q ON q.id = a.parent_id AND q.post_type_id = 1
           WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL""",
    )
    train_tags = defaultdict(set)
    holdout_tags = defaultdict(set)
    for pair in interactions.to_pylist():
        if pair["tag"].strip(" "):
            (train_tags if pair["is_older"] else holdout_tags)[pair["user_id"]].add(
                pair["tag"]
            )
    all_train_tags = set().union(*train_tags.values())
    candidates = {user: all_train_tags - tags for user, tags in train_tags.items()}
    rows = recommendations_df.collect()
    assert Counter(row.user_id for row in rows) == dict.fromkeys(train_tags, 5)
    assert all(row.tag in candidates[row.user_id] for row in rows)
    assert all(row.hit == (row.tag in holdout_tags[row.user_id]) for row in rows)
    baseline_hits = sum(
        5 * len(tags & holdout_tags[user]) / len(tags)
        for user, tags in candidates.items()
    )
    assert sum(row.hit for row in rows) >= 3 * baseline_hits


def test_recommendations_prefer_related_tags_and_allow_fewer_than_k(
    spark, tmp_path, either_size
):
    posts = [
        make_question(1, "|a|b|"),
        make_question(2, "|a|"),
        make_question(3, "|popular|"),
    ]
    posts += [make_answer(id, 1, owner_user_id=1) for id in range(10, 14)]
    posts += [make_answer(id, 3, owner_user_id=1) for id in range(20, 40)]
    posts += [
        make_answer(50, 2, owner_user_id=2),
        make_answer(51, 1, LATER, owner_user_id=2),
        make_answer(52, 2),
    ]
    recommendations_df = responder_tag_recommendations(
        spark, write_folder(tmp_path, posts=posts)
    )
    assert collect_sorted(recommendations_df) == [
        (2, 1, "b", True),
        (2, 2, "popular", False),
    ]


def test_segments_have_low_within_cluster_variance(spark, sample_data):
    users = user_segments(spark, sample_data).toPandas()
    log_features = np.log1p(users[list(FEATURE_COLUMNS)].clip(lower=0))
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_errors = (
        standardized - standardized.groupby(users.segment).transform("mean")
    ) ** 2
    assert squared_errors.to_numpy().sum() <= 0.45 * (standardized**2).to_numpy().sum()
    assert set(users.segment) == set(range(5))


def test_segments_with_fewer_distinct_points_than_clusters(spark, tmp_path):
    users = [
        {"id": id, "reputation": reputation}
        for id, reputation in enumerate([-5, 0, 900, 900])
    ]
    segments_df = user_segments(spark, write_folder(tmp_path, users=users))
    assert collect_sorted(segments_df.select("user_id", "segment")) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_duplicate_suggestions_meet_recall_threshold(spark, sample_data):
    (ground_truth,) = run_sql(
        sample_data,
        """SELECT count(DISTINCT (a.id, b.id)) AS pairs
           FROM forum_post_links
           JOIN forum_posts a ON a.id = post_id JOIN forum_posts b ON b.id = related_post_id
           WHERE link_type_id = 3 AND a.post_type_id = 1 AND b.post_type_id = 1
             AND a.archive_version = b.archive_version
             AND a.creation_date >= TIMESTAMP '2024-01-01' AND b.creation_date < a.creation_date""",
    ).to_pylist()
    assert (
        duplicate_target_suggestions(spark, sample_data).where("hit").count()
        >= 0.5 * ground_truth["pairs"]
    )


def test_duplicate_search_matches_brute_force_ranking(spark, either_size, monkeypatch):
    monkeypatch.setattr("forumweave.models.duplicates._BLOCK_SIZE", 16)
    rng = random.Random(4)
    posts = [
        make_question(
            id,
            "|".join(rng.sample("stuv", rng.randint(0, 3))),
            hour=rng.randrange(12),
            title=" ".join(rng.choices("aaabcdefg", k=rng.randint(0, 5))) or None,
            archive_version=rng.choice([1, 2, 2]),
        )
        for id in range(150)
    ]

    def tokenize(post):
        return tuple((post["title"] or "").split()), tuple(
            sorted(post["tags"].replace("|", ""))
        )

    def score_similarity(new, old):
        title_jaccard, tag_jaccard = (
            len({*a} & {*b}) / max(len({*a, *b}), 1)
            for a, b in zip(tokenize(new), tokenize(old))
        )
        return 2 * title_jaccard + tag_jaccard

    def get_sort_key(new, old):
        return (
            tokenize(new) != tokenize(old),
            -score_similarity(new, old),
            old["creation_date"],
            old["id"],
        )

    expected = []
    for post in posts:
        archive_posts = (
            old for old in posts if old["archive_version"] == post["archive_version"]
        )
        candidates = (old for old in archive_posts if score_similarity(post, old))
        sort_keys = {
            get_sort_key(post, old)
            for old in candidates
            if old["creation_date"] < post["creation_date"]
        }
        if post["creation_date"] >= at_hour(8):
            expected += [
                (post["id"], rank, id)
                for rank, (*_, id) in enumerate(sorted(sort_keys)[:5], 1)
            ]
    matches_df = find_similar_older_questions(
        make_dataframe(spark, "posts", posts), str(at_hour(8)), 5
    )
    assert collect_sorted(matches_df) == sorted(expected)


def test_duplicate_search_is_unaffected_by_sharding_and_pruning(spark, monkeypatch):
    rng = random.Random(5)

    def make_random_text(word_count, vocab_size):
        return " ".join(
            f"w{rng.randrange(1 + rng.randrange(vocab_size))}"
            for _ in range(word_count)
        )

    def make_random_question(id):
        title = make_random_text(900 if id % 50 == 0 else rng.randrange(6), 600)
        return make_question(
            id,
            f"t{id % 7}",
            rng.randrange(40),
            title=title,
            body=make_random_text(id % 9, 30),
        )

    posts_df = make_dataframe(spark, "posts", map(make_random_question, range(900)))
    with monkeypatch.context() as no_pruning_patch:
        no_pruning_patch.setattr("forumweave.models.duplicates._STRETCHES", 1_000)
        expected = collect_sorted(
            find_similar_older_questions(posts_df, str(at_hour(0)), 5)
        )
    monkeypatch.setattr("forumweave.models.duplicates._SHARD_SIZE", 150)
    monkeypatch.setattr("forumweave.models.duplicates._BLOCK_SIZE", 100)
    assert len(expected) > 4_000
    assert (
        collect_sorted(find_similar_older_questions(posts_df, str(at_hour(0)), 5))
        == expected
    )


def test_best_match_ranks_first_when_older_questions_share_its_tokens(spark):
    titles = [
        "slow index scan on one very large table",
        "slow index build",
        "slow index",
    ]
    posts = [make_question(id, hour=id, title=title) for id, title in enumerate(titles)]
    matches_df = find_similar_older_questions(
        make_dataframe(spark, "posts", posts), str(at_hour(2)), 5
    )
    assert collect_sorted(matches_df) == [(2, 1, 1), (2, 2, 0)]


def test_exact_duplicates_are_ranked_oldest_first(spark):
    posts = [
        make_question(id, hour=200 - id, title="slow index", body="why")
        for id in range(200)
    ]
    matches_df = find_similar_older_questions(
        make_dataframe(spark, "posts", posts), str(at_hour(200)), 5
    )
    assert collect_sorted(matches_df) == [(0, rank, 200 - rank) for rank in range(1, 6)]


def test_exact_and_near_duplicates_outrank_common_phrase_matches(spark):
    def make_join_question(id, title, body):
        return make_question(
            id, "|a|b|", hour=id, title=f"how to join {title}", body=body
        )

    body = " ".join(f"word{i}" for i in range(60))
    posts = [
        make_join_question(id, f"two tables {id}", f"text {id}") for id in range(300)
    ]
    posts[100] = make_join_question(100, "two tables", body)
    posts += [
        make_join_question(400, "two tables", body),
        make_join_question(401, "them", f"{body} thanks"),
    ]
    matches_df = find_similar_older_questions(
        make_dataframe(spark, "posts", posts), str(at_hour(400)), 5
    )
    assert collect_sorted(matches_df.where("rank = 1")) == [
        (400, 1, 100),
        (401, 1, 100),
    ]


def test_long_tag_list_does_not_generate_extra_rules(spark):
    tags = [f"t{i}" for i in range(60)]
    posts = [
        make_question(id, tag)
        for id, tag in enumerate([*tags * 5, "|".join(tags), *["t0|t1"] * 4])
    ]
    rules_df = mine_tag_rules(make_dataframe(spark, "posts", posts)).drop("lift")
    assert collect_sorted(rules_df) == [("t0", "t1", 5, 0.5), ("t1", "t0", 5, 0.5)]


def test_topic_model_separates_synthetic_topics(spark, tmp_path):
    rng, num_true_topics = random.Random(6), 4
    posts = [
        make_question(
            id,
            body=" ".join(
                f"the w{id % num_true_topics}x{rng.randrange(40)}" for _ in range(20)
            ),
        )
        for id in range(400)
    ]
    topics_df = question_topics(
        spark, write_folder(tmp_path, posts=[*posts, make_question(999)]), topics=8
    )
    rows_by_id = {row.question_id: row for row in topics_df.collect()}
    assert all(
        sum(row.topic_mix) == pytest.approx(1, abs=1e-3) for row in rows_by_id.values()
    )
    assert rows_by_id.pop(999)[1:] == (None, None, [0.125] * 8)
    counts_by_topic = defaultdict(Counter)
    for id, row in rows_by_id.items():
        counts_by_topic[row.topic][id % num_true_topics] += 1
    assert sum(
        max(counts.values()) for counts in counts_by_topic.values()
    ) >= 0.95 * len(posts)


def test_topic_model_separates_topics_with_high_document_frequency(spark, tmp_path):
    true_topics = ["index vacuum planner", "backup restore dump", "role grant login"]
    posts = [
        make_question(id, title=f"how to {true_topics[id % 3]}") for id in range(90)
    ]
    rows = question_topics(spark, write_folder(tmp_path, posts=posts)).collect()
    assert len({row.topic for row in rows}) == 3
    for row in rows:
        assert sorted(row.keywords.split()[:3]) == sorted(
            true_topics[row.question_id % 3].split()
        )


def test_topic_model_assigns_every_question_with_large_vocabulary(spark, tmp_path):
    posts = [
        make_question(id, body=" ".join(f"w{id // 2}x{i}" for i in range(100)))
        for id in range(1200)
    ]
    topics_df = question_topics(spark, write_folder(tmp_path, posts=posts), topics=3)
    assert topics_df.where("topic IS NOT NULL AND keywords IS NOT NULL").count() == len(
        posts
    )
