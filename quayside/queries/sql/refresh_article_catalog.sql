SELECT company_id, position, pull_id, id AS product_id, texts['default_code'] AS article_code,
       texts['name'] AS article_description, texts['source_type'] AS source_type,
       texts['categ_id'] AS category
FROM $pulled_records JOIN $erp_pull_audit USING (company_id, model, pull_id)
WHERE is_current AND model = 'product'
