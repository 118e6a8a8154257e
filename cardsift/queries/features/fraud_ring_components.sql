WITH RECURSIVE frauds AS (
    SELECT cc_num, trans_num, merchant, t::DATE AS day FROM (${card_timeline}) WHERE is_fraud = 1 AND merchant <> ''
),
links AS (SELECT DISTINCT a.cc_num AS card, b.cc_num AS other FROM frauds AS a JOIN frauds AS b USING (merchant, day)),
reach(card, other) AS (
    SELECT card, card FROM links
    UNION
    SELECT reach.card, links.other FROM reach JOIN links ON links.card = reach.other
),
cards AS (SELECT cc_num, count(DISTINCT trans_num) AS n FROM frauds GROUP BY cc_num)
SELECT card AS customer_id, min(other) AS ring_id, count(*) AS ring_size,
       max(n) FILTER (other = card) AS card_frauds, sum(n)::BIGINT AS ring_frauds
FROM reach JOIN cards ON cc_num = other
GROUP BY card
