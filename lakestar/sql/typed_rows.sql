-- The rows of `source` with silver's names and types.
SELECT * RENAME (
    vendorid AS vendor_id, ratecodeid AS rate_code_id, pulocationid AS pu_location_id, dolocationid AS do_location_id)
FROM (
    SELECT * REPLACE (
        CAST(vendorid AS VARCHAR) AS vendorid, TRY_CAST(passenger_count AS INT) AS passenger_count,
        TRY_CAST(ratecodeid AS INT) AS ratecodeid, TRY_CAST(payment_type AS INT) AS payment_type)
    FROM source)
