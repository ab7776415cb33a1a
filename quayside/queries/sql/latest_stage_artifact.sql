SELECT feed, if(area = 'work', stage, 'manifest') AS kind, entry_id, folder, file_name,
       if(folder IS NULL, 0, count(*) FILTER (folder IS NULL) OVER (PARTITION BY feed, kind))
           AS n_flat_ignored
FROM $staged_files
WHERE (area = 'work' AND stage IN ('A3', 'A4', 'A5') OR area = 'output' AND stage LIKE '%META')
  AND coalesce(folder, '') NOT LIKE '%/%'
QUALIFY row_number() OVER (
    PARTITION BY feed, kind
    ORDER BY folder IS NULL, folder_modified_at DESC NULLS LAST, folder DESC, modified_at DESC,
             file_name, entry_id
) = 1
