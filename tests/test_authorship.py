"""Tests for attributing the words of a post to their authors."""

import random
from collections import Counter

from forumweave.history.authorship import attribute_text_to_authors
from tests.building import at_hour, make_dataframe
from tests.comparing import collect_sorted

ALICE, BOB, CAROL = 1, 2, 3


def make_post_history(spark, posts):
    """Build a post_history DataFrame from posts given as chronological (user_id, text) lists."""
    rows = [
        {
            "id": 1000 * post_id + 999 - hour,
            "post_id": post_id,
            "post_history_type_id": 5 if hour else 2,
            "creation_date": at_hour(hour),
            "user_id": user_id,
            "text": text,
        }
        for post_id, revisions in enumerate(posts)
        for hour, (user_id, text) in enumerate(revisions)
    ]
    return make_dataframe(spark, "post_history", rows)


def get_word_attributions(spark, posts):
    attributions = [{} for _ in posts]
    for row in attribute_text_to_authors(make_post_history(spark, posts)).collect():
        attributions[row.post_id][row.user_id] = row.words
    return attributions


def test_attributes_words_to_original_author(spark):
    original = (ALICE, "<p>one two three four five six</p>")
    cases = [
        ([original], {ALICE: 6}),
        ([original, (BOB, "one two three NEW four five six")], {ALICE: 6, BOB: 1}),
        ([original, (BOB, "four five six one two three")], {ALICE: 6}),
        ([original, (BOB, "<b>one two</b>\nthree four five six")], {ALICE: 6}),
        ([original, (BOB, "spam"), (CAROL, original[1])], {ALICE: 6}),
        ([original, (None, "six wholly other words than two")], {None: 6}),
        ([original, (BOB, None)], {ALICE: 6}),
        ([original, (BOB, "<br>")], {}),
        ([(ALICE, "hi"), (BOB, "hi")], {ALICE: 1}),
    ]
    assert get_word_attributions(spark, [post for post, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_author_share_is_based_on_character_count(spark):
    history_df = make_post_history(
        spark, [[(ALICE, "a b c"), (BOB, "a b c d"), (BOB, "a b c d efghijkl")]]
    )
    assert collect_sorted(attribute_text_to_authors(history_df)) == [
        (0, ALICE, 3, 3, 999, 0.25),
        (0, BOB, 2, 9, 998, 0.75),
    ]


def test_attribution_matches_brute_force_search(spark, either_size):
    rng = random.Random(8)
    posts = [
        [
            (rng.randrange(4), rng.choices("abcd", k=rng.randint(3, 25)))
            for _ in range(num_revisions)
        ]
        for num_revisions in [60, *rng.choices(range(1, 6), k=40)]
    ]

    def find_author(revisions, position):
        latest_text = "".join(revisions[-1][1])
        starts = range(max(position - 2, 0), min(position, len(latest_text) - 3) + 1)
        trigrams = [latest_text[start : start + 3] for start in starts]
        return next(
            user
            for user, words in revisions
            if any(t in "".join(words) for t in trigrams)
        )

    expected = [
        Counter(find_author(post, i) for i in range(len(post[-1][1]))) for post in posts
    ]
    text_posts = [[(user, " ".join(words)) for user, words in post] for post in posts]
    assert get_word_attributions(spark, text_posts) == expected
