-- Every employee with the matched portrait asset and its target path.
WITH assets AS (
    SELECT id, headline, try_cast(date_archived AS TIMESTAMPTZ) AS archived_at
    FROM media_assets WHERE headline IS NOT NULL),
best AS (
    SELECT headline, id AS asset_id FROM (
        SELECT *, row_number() OVER (PARTITION BY headline
            ORDER BY archived_at DESC NULLS LAST, id DESC) AS rn FROM assets)
    WHERE rn = 1),
owners AS (
    SELECT firstname || ' ' || lastname AS headline, max(employee_id) AS employee_id
    FROM employees GROUP BY 1),
matched AS (
    SELECT o.employee_id, b.asset_id FROM owners o JOIN best b ON o.headline = b.headline)
SELECT e.employee_id, m.asset_id,
       CASE WHEN m.asset_id IS NOT NULL THEN 'portraits/' || CAST(e.employee_id AS VARCHAR) || '.jpg' END
           AS target_path
FROM employees e LEFT JOIN matched m ON e.employee_id = m.employee_id
