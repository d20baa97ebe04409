-- A line that has not ended after as many moves as there are branches never will.
WITH RECURSIVE staff AS (
    SELECT e.emp_id, boss.emp_id AS boss_id
    FROM employees e
    LEFT JOIN branch b ON b.branch_id = e.branch_id
    LEFT JOIN employees boss ON boss.emp_id = b.manager_id
),
walk(emp_id, here, above, depth) AS (
    SELECT emp_id, emp_id, boss_id, CAST(0 AS BIGINT) FROM staff
    UNION ALL
    SELECT w.emp_id, s.emp_id, s.boss_id, depth + 1
    FROM walk w JOIN staff s ON s.emp_id = w.above
    WHERE w.above <> w.here AND depth <= (SELECT count(*) FROM branch)
),
ends AS (
    SELECT emp_id, if(above IS NULL, 'broken', 'top') AS ending, here AS last_id, depth
    FROM walk WHERE above IS NULL OR above = here
)
SELECT emp_id, boss_id, coalesce(ending, 'cycle') AS ending, last_id, depth
FROM staff LEFT JOIN ends USING (emp_id)
