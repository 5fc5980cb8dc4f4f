-- uses: extract_fields
SELECT file_name, line_no, vintage, line_text, problem FROM extract_fields WHERE problem IS NOT NULL
