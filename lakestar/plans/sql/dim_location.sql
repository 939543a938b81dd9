SELECT sha256(CAST(location_id AS VARCHAR)) AS location_sk, * FROM {{zones}}
