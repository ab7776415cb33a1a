SELECT l.* REPLACE (make_timestamp(epoch_us(modified_at)) AS modified_at), stage, date_tag
FROM file_listing l JOIN $file_catalog USING (entry_id)
