SELECT mission_prefix, arg_min(path, row_no) AS location_path, min(row_no) AS row_no,
       count(*) AS n_rows, count(DISTINCT path) AS n_paths, count(DISTINCT path) > 1 AS is_ambiguous
FROM (SELECT row_no, trim(location_path, $space) AS path,
             upper(regexp_extract(location_path, '/([A-Za-z]{2})[0-9]', 1)) AS mission_prefix
      FROM location_list)
WHERE mission_prefix <> ''
GROUP BY mission_prefix
