SELECT *,
       if(EXISTS (SELECT 1 FROM damage_reports d WHERE d.issued_id = r.issued_id),
          'Damaged', 'Good') AS book_quality
FROM return_status r
