FROM {{taxi_count_series}}
