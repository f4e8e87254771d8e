SELECT id AS offer_id, offer_type,
       concat_ws('-', offer_type, reward, difficulty, trunc(duration * 24)::INT) AS offer_type_v2,
       reward, difficulty, trunc(duration * 24)::INT AS duration,
       len(channels)::INT AS num_channels,
       list_contains(channels, 'web')::INT AS ch_web,
       list_contains(channels, 'email')::INT AS ch_email,
       list_contains(channels, 'mobile')::INT AS ch_mobile,
       list_contains(channels, 'social')::INT AS ch_social,
       (offer_type = 'bogo')::INT AS type_bogo,
       (offer_type = 'informational')::INT AS type_informational,
       (offer_type = 'discount')::INT AS type_discount
FROM offers
