-- The flat form of every distinct body that is a JSON object, one row per key.
WITH RECURSIVE nodes (body, flat_key, place, value, in_list) AS (
    SELECT DISTINCT body, '', []::UBIGINT[], try_cast(body AS JSON), false
    FROM api_responses WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT parent.body,
        CASE WHEN json_type(parent.value) = 'OBJECT'
                THEN concat_ws('_', nullif(parent.flat_key, ''), child.key)
            WHEN child.type = 'OBJECT' THEN parent.flat_key
            ELSE parent.flat_key || '_' END,
        list_append(parent.place, child.id), child.value, json_type(parent.value) = 'ARRAY'
    FROM nodes AS parent, json_each(parent.value) AS child
    WHERE json_type(parent.value) = 'OBJECT'
        OR json_type(parent.value) = 'ARRAY' AND NOT parent.in_list
)
SELECT body, flat_key, arg_max_null(value, place) AS value
FROM nodes
WHERE json_type(value) <> 'OBJECT' AND (json_type(value) <> 'ARRAY' OR in_list)
GROUP BY body, flat_key
