-- Each employee's newest asset whose headline is exactly 'first last'.
WITH assets AS (
    SELECT id, headline, try_cast(date_archived AS TIMESTAMPTZ) AS archived_at
    FROM media_assets WHERE headline IS NOT NULL),
best AS (
    SELECT headline, id AS asset_id, archived_at FROM (
        SELECT *, row_number() OVER (PARTITION BY headline
            ORDER BY archived_at DESC NULLS LAST, id DESC) AS rn FROM assets)
    WHERE rn = 1),
owners AS (
    SELECT firstname || ' ' || lastname AS headline, max(employee_id) AS employee_id
    FROM employees GROUP BY 1)
SELECT o.employee_id, b.asset_id, b.archived_at
FROM owners o JOIN best b ON o.headline = b.headline
