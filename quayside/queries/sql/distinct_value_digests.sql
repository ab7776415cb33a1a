-- Per batch, issue and subject, the distinct values in order of appearance.
WITH per_value AS (
    SELECT batch_id, issue, if(issue = 'missing_location', mission_prefix, article_code) AS subject,
           detail, count(*) AS n, min(line_id) AS first_line
    FROM $issue_rows
    GROUP BY ALL
), per_subject AS (
    SELECT batch_id, issue, subject, sum(n)::BIGINT AS n_rows, min(first_line) AS first_line,
           coalesce(list(detail ORDER BY first_line) FILTER (trim(detail, $space) <> ''), [])
               AS items
    FROM per_value
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY batch_id, issue ORDER BY first_line) AS group_no,
       len(items) AS n_values,
       concat(array_to_string(items[:5], ', '),
              if(len(items) > 5, printf(' (+%d more)', len(items) - 5), '')) AS shown
FROM per_subject
