WITH listed AS (
    SELECT *, concat_ws('; ',
               nullif(n_kit_deployed, 0) || ' Kit(s) to assess',
               nullif(n_review, 0) || ' row(s) with an Article Code to look up',
               nullif(n_missing_location, 0) || ' row(s) missing a Location',
               nullif(n_duplicate, 0) || ' duplicate row(s)') AS items
    FROM (SELECT batch_id, date_tag, week_tag, outcome FROM $batch_manifests)
    JOIN $batch_counts USING (batch_id)
)
SELECT batch_id, outcome, n_kit_deployed AS n_kits,
       outcome = 'empty_extract' OR items <> '' AS needs_review,
       concat(week_tag, ' - Batch ', date_tag, CASE outcome
           WHEN 'completed'
               THEN if(needs_review, ' completed - review needed', ' completed successfully')
           WHEN 'nothing_to_import'
               THEN ' - nothing to import' || if(needs_review, ' - review needed', '')
           ELSE ' - EMPTY EXTRACT - action needed' END) AS subject,
       'REVIEW REQUIRED: ' || nullif(items, '') || '.' AS status_line,
       concat(n_total, ' line(s) extracted, ', n_imported, ' imported',
              if(outcome = 'empty_extract', ': the extract holds no data.', '.')) AS headline
FROM listed
