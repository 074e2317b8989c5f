SELECT file_path, event_type, dt, strlen(content) AS n_bytes, content
FROM landing_files WHERE content != ''
