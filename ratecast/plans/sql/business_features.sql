-- Published stars, review count and open flag per business.
SELECT business_id, stars AS business_stars, review_count AS business_review_count, is_open AS business_is_open
FROM business
