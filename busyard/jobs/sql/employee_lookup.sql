-- The department record of the lowest employee number on file.
SELECT emp_empl_no, dept_dept_code FROM employees WHERE emp_empl_no = (SELECT min(emp_empl_no) FROM employees)
