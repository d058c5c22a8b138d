-- Each user's most frequent tag; ties go to the greatest tag.
WITH p AS (SELECT user_id, UNNEST(purchases) AS p FROM purchase_baskets),
t AS (SELECT user_id, UNNEST(p.tags) AS tag FROM p),
c AS (SELECT user_id, tag, COUNT(*) AS n FROM t WHERE tag IS NOT NULL GROUP BY user_id, tag),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY n DESC, tag DESC) AS rn FROM c)
SELECT user_id, tag AS top_tag, n AS tag_count FROM r WHERE rn = 1
