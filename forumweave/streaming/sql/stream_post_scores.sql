SELECT post_id, count(*) AS votes, count(*) FILTER (vote_type_id = 2) AS up_votes,
       count(*) FILTER (vote_type_id = 3) AS down_votes, count(*)
           FILTER (vote_type_id = 5) AS favourites,
       up_votes - down_votes AS score,
       coalesce(sum(bounty_amount) FILTER (vote_type_id = 8), 0)::BIGINT AS bounty_offered,
       max(creation_date) AS last_vote
FROM forum_votes WHERE post_id IS NOT NULL
GROUP BY post_id
