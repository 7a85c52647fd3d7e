WITH payments AS (
    SELECT source_key, row_pos, total_amount,
           (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            abs(total_amount)) AS ride,
           row_number() OVER (PARTITION BY ride, sign(total_amount) ORDER BY source_key, row_pos)
               AS turn
    FROM trips
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
      AND tpep_dropoff_datetime IS NOT NULL AND pulocationid IS NOT NULL
      AND dolocationid IS NOT NULL AND isfinite(total_amount))
SELECT refund.source_key, refund.row_pos, refund.total_amount,
       charge.source_key AS charge_source_key, charge.row_pos AS charge_row_pos
FROM payments refund
LEFT JOIN (SELECT * FROM payments WHERE total_amount > 0) charge USING (ride, turn)
WHERE refund.total_amount < 0
