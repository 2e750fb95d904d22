-- The coordinates that may be used.
SELECT * FROM geocodes WHERE lower(location) NOT IN (SELECT term FROM watch_terms WHERE list_name = 'generic')
