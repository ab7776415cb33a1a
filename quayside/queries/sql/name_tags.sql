-- What each file name in any table says about its date.
SELECT file_name,
       nullif(regexp_extract(file_name, '([0-9]{6})\.[\pL0-9_]+\z', 1), '') AS date_tag,
       try_strptime(date_tag, '%y%m%d')::DATE AS tag_date,
       try_strptime(regexp_extract(file_name, '[0-9]{6}'), '%y%m%d')::DATE AS name_date,
       printf('Y%02dW%02d', isoyear(tag_date - 7) % 100, week(tag_date - 7)) AS week_tag,
       starts_with(file_name, 'EXTRACTION_') AND ends_with(file_name, '.csv') AS is_extract
FROM (SELECT file_name FROM extract_batches UNION SELECT file_name FROM inbox_files
      UNION SELECT file_name FROM file_listing)
