SELECT * EXCLUDE (body),
       if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS doc
FROM run_manifests
