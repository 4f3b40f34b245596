SELECT file_name, line_no, reason, line_text FROM $csv_rows WHERE reason NOTNULL
