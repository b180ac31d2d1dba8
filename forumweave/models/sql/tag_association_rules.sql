-- uses: question_tags
WITH RECURSIVE subsets AS (
    SELECT question_id, [tag] AS tags FROM question_tags
    QUALIFY count(*) OVER (PARTITION BY tag) >= 5
    UNION ALL
    SELECT question_id, list_append(s.tags, tag)
    FROM subsets s JOIN question_tags USING (question_id) WHERE tag > s.tags[-1]
    QUALIFY count(*) OVER (PARTITION BY s.tags, tag) >= 5
),
supports AS (SELECT tags, count(*) AS n FROM subsets GROUP BY tags)
SELECT array_to_string(a.tags, '|') AS antecedent, consequent, whole.n AS support,
       whole.n / a.n AS confidence,
       confidence / (c.n / (SELECT count(DISTINCT question_id) FROM question_tags)) AS lift
FROM (SELECT *, unnest(tags) AS consequent FROM supports) whole
JOIN supports a ON a.tags = list_filter(whole.tags, lambda t: t <> consequent)
JOIN supports c ON c.tags = [consequent]
