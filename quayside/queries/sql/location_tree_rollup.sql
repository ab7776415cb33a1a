WITH paths AS (
    SELECT complete_name,
           [part FOR part IN string_split(complete_name, '/') IF part <> ''] AS segments
    FROM stock_locations
    WHERE trim(complete_name, $space) <> ''
), ancestors AS (
    SELECT *, generate_subscripts(segments, 1) AS n FROM paths
)
SELECT array_to_string(segments[:n], '/') AS node_path, n::INT AS depth,
       if(n > 1, array_to_string(segments[:n - 1], '/'), NULL) AS parent_path,
       count(*) FILTER (n = len(segments)) AS n_records, count(*) AS n_locations,
       count(*) FILTER (ends_with(complete_name, 'VL_Transit_IN')
                          AND complete_name ILIKE '%coordination%')
           AS n_transit_in,
       count(DISTINCT segments[n + 1]) AS n_children
FROM ancestors
GROUP BY 1, 2, 3
