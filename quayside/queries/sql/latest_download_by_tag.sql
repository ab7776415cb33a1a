SELECT feed, entry_id, folder, file_name, date_tag,
       count(entry_id) OVER (PARTITION BY feed) AS n_tagged
FROM (SELECT DISTINCT feed FROM file_listing)
LEFT JOIN (FROM $staged_files WHERE area = 'downloads' AND date_tag IS NOT NULL) USING (feed)
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY date_tag DESC, entry_id DESC) = 1
