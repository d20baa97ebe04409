SELECT l.*, kept_id FROM issued_status l JOIN {{quality/duplicate_loans}} USING (issued_id)
