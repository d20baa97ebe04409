SELECT *, CAST(NULL AS VARCHAR) AS book_quality FROM return_status
