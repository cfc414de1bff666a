-- uses: flat_fields
SELECT response_id, flat_key,
    CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind,
    CASE WHEN kind <> 'number' THEN value ->> '$' END AS text_value,
    CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value
FROM (SELECT DISTINCT response_id, body FROM api_responses) JOIN flat_fields USING (body)
