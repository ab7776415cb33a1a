SELECT DISTINCT upper(trim(line_text, $space)) AS mission_prefix
FROM mission_allowlist
WHERE trim(line_text, $space) <> '' AND trim(line_text, $space) NOT LIKE '#%'
