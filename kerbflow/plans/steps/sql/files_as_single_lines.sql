SELECT file_path, replace(file_text, chr(10), '') AS line FROM spool_files
