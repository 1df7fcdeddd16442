-- Each request with its trimmed search term, and whether that is a valid regular expression.
SELECT *, term = '' OR try(regexp_matches('', term)) IS NOT NULL AS valid
FROM (
    SELECT *, regexp_replace(coalesce(search_term, ''),
        '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS term
    FROM explore_requests
)
