WITH reasons AS (
    SELECT source_key, row_pos, concat_ws(',',
        CASE WHEN vendorid IS NULL THEN 'vendorid' END,
        CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
        CASE WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END,
        CASE WHEN passenger_count IS NULL THEN 'passenger_count' END,
        CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'trip_distance' END,
        CASE WHEN ratecodeid IS NULL THEN 'ratecodeid' END,
        CASE WHEN store_and_fwd_flag IS NULL THEN 'store_and_fwd_flag' END,
        CASE WHEN pulocationid IS NULL THEN 'pulocationid' END,
        CASE WHEN dolocationid IS NULL THEN 'dolocationid' END,
        CASE WHEN payment_type IS NULL THEN 'payment_type' END,
        CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'fare_amount' END,
        CASE WHEN extra IS NULL OR isnan(extra) THEN 'extra' END,
        CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 'mta_tax' END,
        CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 'tip_amount' END,
        CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 'tolls_amount' END,
        CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge)
             THEN 'improvement_surcharge' END,
        CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 'total_amount' END,
        CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge)
             THEN 'congestion_surcharge' END,
        CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 'airport_fee' END
    ) AS missing_columns
    FROM trips)
SELECT *, len(string_split(missing_columns, ',')) AS missing_count,
       list_has_any(string_split(missing_columns, ','),
                    ['fare_amount', 'total_amount', 'trip_distance']) AS lacks_required
FROM reasons
WHERE missing_columns <> ''
