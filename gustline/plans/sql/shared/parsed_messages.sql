-- Every message with its readings as a list of JSON values; null if it is unreadable.
SELECT * EXCLUDE (document),
    CASE WHEN json_type(document) = 'OBJECT' THEN [document]
        WHEN json_type(document) = 'ARRAY'
            AND list_has_all(['OBJECT', 'NULL'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]') END AS elements
FROM (SELECT *, try_cast(decode(msg_value, 'replace') AS JSON) AS document FROM topic_messages)
