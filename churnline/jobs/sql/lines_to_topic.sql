SELECT file_path, line AS value FROM ${stripped_lines}
