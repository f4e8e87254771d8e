-- uses: valid_events, receipt_journeys, expand_offers
WITH campaign AS (
    SELECT max(time) AS last_hour FROM valid_events
), windows AS (
    SELECT j.*, range(offer_received_time, least(window_end, last_hour) + 1) AS open_hours
    FROM receipt_journeys j, campaign
), open_hours AS (
    SELECT DISTINCT customer_id, unnest(open_hours) AS time FROM windows
), quiet_spend AS (
    SELECT customer_id, sum(amount)::DOUBLE AS spend
    FROM valid_events ANTI JOIN open_hours USING (customer_id, time)
    GROUP BY ALL
), rated AS (
    SELECT w.*, coalesce(q.spend, 0) / nullif(last_hour + 1 - coalesce(n_open, 0), 0) AS rate,
           first_completed_time <> -1 AND rate IS NOT NULL AS paid
    FROM windows w
    LEFT JOIN quiet_spend q USING (customer_id)
    LEFT JOIN (SELECT customer_id, count(*) AS n_open FROM open_hours GROUP BY ALL)
        USING (customer_id),
    campaign
), totals AS (
    SELECT offer_id, count(rate) AS n_receipts, count(customer_id) - count(rate) AS n_skipped,
           coalesce(sum(transaction_amount) FILTER (rate IS NOT NULL), 0) AS spend,
           coalesce(sum(len(open_hours) * rate), 0) AS expected_spend,
           coalesce(sum(reward) FILTER (paid), 0)::BIGINT AS reward_cost,
           coalesce(sum(reward) FILTER (paid AND first_viewed_time NOT BETWEEN 0
                                        AND first_completed_time), 0)::BIGINT AS unseen_reward_cost
    FROM expand_offers LEFT JOIN rated USING (offer_id)
    GROUP BY offer_id
)
SELECT *, (spend - expected_spend - reward_cost) / nullif(reward_cost, 0) AS roi FROM totals
