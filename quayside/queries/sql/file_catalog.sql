SELECT entry_id, feed,
       CASE WHEN is_extract THEN 'source'
            WHEN regexp_full_match(file_name, 'A1_EXTRACTION_.*\.csv|A2_EXTRACTION_.*\.txt', 's')
              OR regexp_full_match(file_name, 'A(3|4|5|5B|6)_EXTRACTION_.*\.xlsx', 's')
              OR regexp_full_match(file_name, 'A[356]_META_EXTRACTION_.*\.json', 's')
            THEN split_part(file_name, '_EXTRACTION_', 1) END AS stage,
       date_tag, name_date, week_tag,
       week_tag IS NOT NULL AND coalesce(folder <> week_tag, true) AS misfiled
FROM file_listing JOIN $name_tags USING (file_name)
