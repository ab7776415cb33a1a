SELECT entry_id, feed, file_name, size_bytes,
       ((sum(room) OVER (ORDER BY floor(epoch(modified_at)), entry_id) - room) // max_bytes)::BIGINT
           AS instalment
FROM (
    SELECT *, 64::BIGINT << 30 AS max_bytes, greatest(size_bytes, (max_bytes + 999) // 1000) AS room
    FROM file_listing WHERE area = 'downloads'
)
