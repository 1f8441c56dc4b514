WITH objects AS (
    SELECT object_name, count(*) AS reading_count,
           regexp_extract(object_name, '(?s)^([^:]+):(.+)$', ['domain', 'properties']) AS own
    FROM bean_readings
    WHERE object_name IS NOT NULL
    GROUP BY object_name
), patterns AS (
    SELECT *, regexp_extract(rule_pattern, '(?s)^([^:]+):(.+)$', ['domain', 'properties']) AS wanted
    FROM exporter_rules
), fitting AS (
    SELECT object_name, min(rule_no) FILTER (rule_kind = 'deny') AS denied_by,
           min(rule_no) FILTER (rule_kind = 'allow') AS allowed_by
    FROM (
        SELECT *, string_split(own.properties, ',') AS has, string_split(wanted.properties, ',') AS needs
        FROM objects JOIN patterns ON own.domain = wanted.domain AND own.domain <> ''
    )
    WHERE list_has_all(has || ['*'], needs) AND (list_contains(needs, '*') OR list_has_all(needs, has))
    GROUP BY object_name
)
SELECT object_name,
       CASE WHEN own.domain = '' THEN 'malformed'
            WHEN denied_by IS NOT NULL THEN 'denied'
            WHEN allowed_by IS NOT NULL THEN 'allowed'
            ELSE 'unlisted' END AS verdict,
       coalesce(denied_by, allowed_by) AS rule_no, reading_count
FROM objects LEFT JOIN fitting USING (object_name)
