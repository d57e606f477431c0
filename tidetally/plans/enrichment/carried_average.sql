WITH changes AS (
  SELECT window_end AS valid_from, avg_value, row_number() OVER (ORDER BY window_end) AS place,
         count(*) OVER () AS all_windows
  FROM windows
  QUALIFY avg_value IS DISTINCT FROM lag(avg_value) OVER (ORDER BY window_end))
SELECT valid_from, lead(valid_from) OVER in_order AS valid_to, avg_value,
       coalesce(lead(place) OVER in_order, all_windows + 1) - place AS n_windows
FROM changes
WINDOW in_order AS (ORDER BY valid_from)
