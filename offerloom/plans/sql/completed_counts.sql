-- uses: member_mart
SELECT customer_id, count(*) FILTER (offer_completed = 1) AS num_offer_completed,
       count(*) FILTER (offer_completed = 1 AND offer_viewed = 1) AS num_offer_completed_viewed,
       count(*) FILTER (offer_completed = 1 AND offer_viewed = 0) AS num_offer_completed_not_viewed,
       count(*) FILTER (offer_completed = 1 AND ch_web = 1) AS num_oc_ch_web,
       count(*) FILTER (offer_completed = 1 AND ch_social = 1) AS num_oc_ch_social,
       count(*) FILTER (offer_completed = 1 AND ch_mobile = 1) AS num_oc_ch_mobile,
       count(*) FILTER (offer_completed = 1 AND ch_email = 1) AS num_oc_ch_email
FROM member_mart
GROUP BY customer_id
