SELECT file_path, feed, strlen(file_text) AS text_bytes, sha256(file_text) AS text_sha256
FROM spool_files
WHERE feed IN ('taxi', 'rain', 'flights')
