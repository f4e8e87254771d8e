SELECT id AS customer_id,
       CASE WHEN became_member_on BETWEEN 10000000 AND 99999999
            THEN try_strptime(became_member_on::VARCHAR, '%Y%m%d')::DATE END AS date_registered,
       CASE WHEN ('0x' || md5('0:' || id)[:8])::BIGINT < 0.33 * 4294967296
            THEN 'test' ELSE 'train' END AS split
FROM profiles
