SELECT file_path, place AS line_number, line FROM ${file_items} WHERE NOT is_json
