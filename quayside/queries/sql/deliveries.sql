SELECT batch_id, feed, make_timestamp(epoch_us(landed_at)) AS landed_at, date_tag, tag_date,
       week_tag
FROM extract_batches JOIN $name_tags USING (file_name)
