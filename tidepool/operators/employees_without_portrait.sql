-- Employees without a matched portrait, with total, matched and missing counts.
WITH assets AS (
    SELECT id, headline FROM media_assets WHERE headline IS NOT NULL),
owners AS (
    SELECT firstname || ' ' || lastname AS headline, max(employee_id) AS employee_id
    FROM employees GROUP BY 1),
matched AS (
    SELECT DISTINCT o.employee_id FROM owners o JOIN assets a ON o.headline = a.headline),
counts AS (
    SELECT (SELECT count(*) FROM employees) AS n_total, (SELECT count(*) FROM matched) AS n_matched)
SELECT e.employee_id, e.firstname, e.lastname, n_total, n_matched, n_total - n_matched AS n_missing
FROM employees e, counts
WHERE e.employee_id NOT IN (SELECT employee_id FROM matched)
