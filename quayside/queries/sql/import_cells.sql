SELECT batch_id, line_id,
       unnest(['Article Code', 'Location', 'Status', 'Serial number', 'Project Code', 'Brand',
               'Model', 'Comment', 'Purchase reference', 'Currency', 'Price', 'Invoice Number',
               'Warranty', 'Manufacturing date']) AS column_name,
       coalesce(unnest([article_code, location, status, serial_number, project_code, brand, model,
                        comment, purchase_reference, currency, price, invoice_number, warranty,
                        manufacturing_date]), '') AS cell
FROM $asset_import
