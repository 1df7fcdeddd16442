SELECT source_file, modified_at, size_bytes, (len(string_split(source_file, '/')) - 1)::INT AS depth,
    depth = 3 AS in_fixed_layout
FROM song_files
WHERE ends_with(source_file, '.h5')
