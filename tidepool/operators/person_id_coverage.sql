-- Employees lacking a registry person id, and the distinct ids present.
SELECT
    count(*) FILTER (WHERE person_id IS NULL) AS n_missing,
    count(*) AS n_total,
    coalesce(list_sort(list(firstname || ' ' || lastname) FILTER (WHERE person_id IS NULL)), []) AS missing_names,
    coalesce(list_sort(list(DISTINCT person_id) FILTER (WHERE person_id IS NOT NULL)), []) AS distinct_ids
FROM employees
