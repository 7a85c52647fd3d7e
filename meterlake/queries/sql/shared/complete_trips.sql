SELECT *
FROM usable_trips
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(extra) AND NOT isnan(mta_tax) AND NOT isnan(tip_amount)
  AND NOT isnan(tolls_amount) AND NOT isnan(improvement_surcharge)
  AND NOT isnan(congestion_surcharge) AND NOT isnan(airport_fee)
