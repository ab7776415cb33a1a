-- The last page landed at each offset.
SELECT * EXCLUDE (page_id, fetched_at) FROM $judged_pages
QUALIFY page_id = max(page_id) OVER (PARTITION BY company_id, model, pull_id, page_offset)
