SELECT batch_id, article_code,
       row_number() OVER (PARTITION BY batch_id ORDER BY min(line_id)) AS group_no,
       count(*) AS n_rows,
       if(count(*) > 5, '',
          coalesce(string_agg(detail, ', ' ORDER BY line_id) FILTER (trim(detail, $space) <> ''),
                   ''))
           AS serials
FROM $issue_rows
WHERE issue = 'review'
GROUP BY batch_id, article_code
