-- Each loan with the number of its returns and the earliest of their dates.
SELECT l.*,
       (SELECT count(*) FROM return_status r WHERE r.issued_id = l.issued_id) AS return_count,
       (SELECT min(return_date) FROM return_status r WHERE r.issued_id = l.issued_id) AS return_date
FROM issued_status l
