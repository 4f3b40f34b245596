SELECT feature, if(continuous, 'median', 'most_frequent') AS strategy,
       if(continuous, median, most_frequent) AS fill_value, n_missing
FROM $fill_values
