-- uses: offer_event_counts, completed_counts
SELECT customer_id,
       coalesce(round_even(num_offer_viewed / nullif(num_offer_received, 0) * 100, 0) / 100, 0)
           AS offer_view_rate,
       coalesce(round_even(num_offer_completed
                           / nullif(num_offer_received - num_info_offer_received, 0) * 100, 0)
                / 100, 0) AS offer_completion_rate,
       coalesce(num_info_offer_viewed / nullif(num_info_offer_received, 0), 0) AS info_view_rate
FROM offer_event_counts JOIN completed_counts USING (customer_id)
