WITH managed AS (
    SELECT branch.*, emp_name AS manager FROM branch JOIN employees ON emp_id = manager_id
)
SELECT emp_name, emp_id, position, salary, branch_id, manager_id, branch_address, contact_no,
       manager
FROM employees JOIN managed USING (branch_id)
