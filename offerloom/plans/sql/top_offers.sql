-- uses: rank_offers
SELECT * EXCLUDE (is_top) FROM rank_offers WHERE is_top
