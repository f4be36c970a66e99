-- Model features derived from user records.
WITH u AS (
    SELECT DISTINCT user_id, average_stars, review_count, useful, funny, cool, elite, friends, yelping_since,
           compliment_funny, fans
    FROM users
)
SELECT user_id, average_stars AS user_average_stars, review_count AS user_review_count, useful,
       useful + funny + cool AS votes,
       ((length(elite) - length(replace(elite, '20', ''))) // 2)::BIGINT AS elite_20,
       ((length(friends) - length(replace(friends, '20', ''))) // 2 + 1)::BIGINT AS friends_20,
       (length(elite) - length(replace(elite, ',', '')) + 1)::BIGINT AS elite_tokens,
       (length(friends) - length(replace(friends, ',', '')) + 1)::BIGINT AS friend_tokens,
       (DATE '2022-01-01' - TRY_CAST(substr(yelping_since, 1, 10) AS DATE))::DOUBLE / 365.25 AS account_age,
       compliment_funny, fans
FROM u
