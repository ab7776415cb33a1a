SELECT (3 - grouping(prefix) - grouping(project) - grouping(shipped))::INT AS rollup_level,
       coalesce(prefix, 'ALL') AS mission_prefix, coalesce(project, 'ALL') AS project_code,
       coalesce(shipped, 'ALL') AS ship_month, count(*) AS n_lines, count(line_value) AS n_valued,
       coalesce(sum(line_value), 0)::DECIMAL(38, 2) AS total_value
FROM (SELECT mission_prefix AS prefix, upper(project_code) AS project, ship_month AS shipped,
             line_value
      FROM $current_checked_lines)
GROUP BY ROLLUP (prefix, project, shipped)
HAVING count(*) > 0
