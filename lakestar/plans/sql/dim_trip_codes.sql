WITH combinations AS (
    SELECT vendor_id, payment_type, rate_code_id,
        CASE upper(trim(store_and_fwd_flag, ' ')) WHEN 'Y' THEN true WHEN 'N' THEN false END AS was_stored,
        count(*) AS trip_count
    FROM {{trips}}
    GROUP BY ALL)
SELECT sha256(CAST(to_json(struct_pack(vendor_id, payment_type, rate_code_id, was_stored)) AS VARCHAR)) AS codes_sk,
    vendor_id, payment_type, rate_code_id, was_stored,
    CASE payment_type WHEN 0 THEN 'App' WHEN 1 THEN 'Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_name,
    CASE rate_code_id WHEN 1 THEN 'Standard' WHEN 2 THEN 'Flat airport fare' WHEN 3 THEN 'Far airport'
        WHEN 4 THEN 'Out of town' WHEN 5 THEN 'Agreed' WHEN 6 THEN 'Group' ELSE 'Unknown' END AS rate_name,
    trip_count
FROM combinations
