SELECT feed, path, size_bytes, modified_at FROM feed_files WHERE path LIKE '%.csv'
