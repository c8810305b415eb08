SELECT * FROM archive_lines JOIN parsed_texts ON origin = 'archive' AND id = line_id
