SELECT file_id, arg_max_null(ocr_text, seq) AS ocr_text FROM attachment_text GROUP BY file_id
