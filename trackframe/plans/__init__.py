"""DataFrame transformations that build the catalog's tables and reports.

``records`` are raw rows decoded from song files. ``songs`` is the song table: records that have been
cleaned and deduplicated by song id. Strings are compared exactly and sorted by code point.

Most functions are lazy and only build a query plan. Those that read their input more than once run
jobs eagerly and store intermediate results in the session's shared directory.
"""
