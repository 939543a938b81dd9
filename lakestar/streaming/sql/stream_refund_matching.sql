WITH feed AS {{messages}}
SELECT refund.message_id AS refund_id, refund.vendor_id, refund.received_at AS refund_at,
    refund.total_amount AS refund_amount, charge.message_id AS charge_id,
    (epoch_us(refund.received_at) - epoch_us(charge.received_at)) / 1e6 AS delay_seconds
FROM feed AS refund
LEFT JOIN feed AS charge
    ON charge.vendor_id = refund.vendor_id
    AND charge.tpep_pickup_datetime = refund.tpep_pickup_datetime
    AND charge.tpep_dropoff_datetime = refund.tpep_dropoff_datetime
    AND charge.pu_location_id = refund.pu_location_id AND charge.do_location_id = refund.do_location_id
    AND charge.total_amount = -refund.total_amount
    AND charge.received_at BETWEEN refund.received_at - INTERVAL 24 HOUR AND refund.received_at
WHERE refund.total_amount < 0
QUALIFY row_number() OVER (PARTITION BY refund.message_id ORDER BY charge.received_at DESC, charge.message_id DESC) = 1
