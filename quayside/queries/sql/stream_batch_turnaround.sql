SELECT d.entry_id, d.feed, d.date_tag, m.entry_id AS manifest_entry_id,
       (epoch_us(m.modified_at) - epoch_us(d.modified_at)) // 1000000 AS seconds_taken,
       if(m.entry_id IS NULL, 'stalled', 'finished') AS status
FROM $staged_files d
LEFT JOIN (FROM $staged_files WHERE area = 'output' AND stage LIKE '%META') m
       ON m.feed = d.feed AND m.date_tag = d.date_tag
      AND m.modified_at BETWEEN d.modified_at AND d.modified_at + INTERVAL 24 HOUR
WHERE d.area = 'downloads' AND d.stage = 'source' AND d.date_tag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.entry_id ORDER BY m.modified_at, m.entry_id) = 1
