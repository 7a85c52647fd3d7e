SELECT object_key[6:] AS file_name, size_bytes,
       CASE WHEN contains(lower(file_name), 'total_aggregated') THEN 'TotalAggregatedFact'
            WHEN contains(lower(file_name), 'location_aggregated') THEN 'LocationAggregatedFact'
            WHEN contains(lower(file_name), 'location_dimension') THEN 'LocationDimension'
            WHEN contains(lower(file_name), 'time_dimension') THEN 'TimeDimension'
       END AS target_table
FROM lake_objects
WHERE starts_with(object_key, 'gold/')
