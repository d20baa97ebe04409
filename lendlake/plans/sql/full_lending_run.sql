-- Each nested WITH hides a table behind its new version, so that later steps see the change.
WITH catalogue AS {{plans/insert_books}},
     register AS {{plans/update_member_addresses}},
     graded AS {{plans/grade_returns}},
     pruned AS {{plans/delete_loan}}
SELECT table_name, row_count, CAST(control_total AS DECIMAL(20, 2)) AS control_total FROM (
    WITH books AS (FROM catalogue), members AS (FROM register), issued_status AS (FROM pruned),
    summary AS {{reports/book_issue_summary}},
    expensive AS {{reports/expensive_books}},
    taken_back AS (
        SELECT DISTINCT return_id, issued_id, book_quality
        FROM return_requests
        WHERE seq IN (SELECT seq FROM {{plans/return_books}} WHERE outcome = 'returned')
    ),
    shelved AS (
        SELECT * REPLACE (
            if(isbn IN (SELECT issued_book_isbn FROM pruned SEMI JOIN taken_back USING (issued_id)),
               'yes', status) AS status)
        FROM catalogue
    )
    FROM (
        WITH books AS (FROM shelved),
        return_status AS (FROM graded UNION ALL BY NAME FROM taken_back),
        performance AS {{reports/branch_performance}},
        lent AS (FROM {{plans/issue_books}} WHERE outcome = 'issued'),
        all_loans AS (
            SELECT issued_id, issued_date FROM pruned
            UNION ALL SELECT request_id, issued_date FROM lent
        )
        SELECT 'branch' AS table_name, count(*) AS row_count, NULL AS control_total FROM branch
        UNION ALL SELECT 'employees', count(*), NULL FROM employees
        UNION ALL SELECT 'members', count(*), count(member_address) FROM register
        UNION ALL SELECT 'books', count(*),
            count(*) FILTER (status = 'yes') - (SELECT count(*) FROM lent) FROM shelved
        UNION ALL SELECT 'issued_status', count(*), NULL FROM all_loans
        UNION ALL SELECT 'return_status', count(*), count(*) FILTER (book_quality = 'Damaged')
            FROM return_status
        UNION ALL SELECT 'book_issue_summary', count(*),
            CAST(coalesce(sum(issued_count), 0) AS BIGINT) FROM summary
        UNION ALL SELECT 'expensive_books', count(*), coalesce(sum(rental_price), 0) FROM expensive
        UNION ALL SELECT 'branch_performance', count(*), coalesce(sum(total_revenue), 0)
            FROM performance
        UNION ALL SELECT 'active_members', count(DISTINCT member_id), NULL
            FROM register JOIN pruned ON issued_member_id = member_id
            WHERE date_diff('month', issued_date, DATE '2025-02-01') <= 7
        UNION ALL SELECT 'overdue_loan_details', count(*),
            CAST(coalesce(sum(DATE '2025-02-01' - issued_date), 0) AS BIGINT)
            FROM all_loans ANTI JOIN return_status USING (issued_id)
            WHERE DATE '2025-02-01' - issued_date > 30
    )
)
