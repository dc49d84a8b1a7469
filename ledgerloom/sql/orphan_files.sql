SELECT f.path, f.size_bytes, (SELECT count(*) FROM book_lines l WHERE l.path = f.path) AS records, f.modified_at
FROM book_files f WHERE f.path NOT IN (SELECT path FROM arrivals)
