"""Numeric codes used in the dump format's ``*_type_id`` columns."""

# post_type_id
QUESTION = 1
ANSWER = 2

# vote_type_id
ACCEPT_VOTE = 1
UP_VOTE = 2
DOWN_VOTE = 3
FAVOURITE_VOTE = 5
BOUNTY_OFFERED = 8

# link_type_id
DUPLICATE_LINK = 3

# post_history_type_id; each field has three codes: initial value, edit and rollback
TITLE_REVISIONS = (1, 4, 7)
BODY_REVISIONS = (2, 5, 8)
TAG_REVISIONS = (3, 6, 9)
EDITS = (4, 5, 6, 7, 8, 9)
ROLLBACKS = (7, 8, 9)
POST_CLOSED = 10
POST_REOPENED = 11
