-- uses: offer_funnel, expand_offers
WITH scores AS (
    SELECT offer_id, offer_type_v2, viewed_rate * completion_rate AS engagement_score,
           o.difficulty / nullif(o.duration, 0) AS normalized_difficulty,
           engagement_score * (1 - normalized_difficulty) AS contribution_score
    FROM expand_offers o JOIN offer_funnel USING (offer_id)
    WHERE o.offer_type <> 'informational'
), ranks AS (
    SELECT *, (SELECT nullif(count(DISTINCT b.contribution_score), 0)::INT FROM scores b
               WHERE b.contribution_score >= a.contribution_score) AS rank_contribution_score
    FROM scores a
)
SELECT *, coalesce(rank_contribution_score <= 4, false) AS is_top FROM ranks
