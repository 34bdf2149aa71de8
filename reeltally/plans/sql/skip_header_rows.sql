SELECT file_name, line_no, line FROM rating_lines
WHERE line <> '' AND split_part(line, ',', 1) <> 'userId'
