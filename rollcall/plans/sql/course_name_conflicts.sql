-- Course ids with several names and names shared by several ids.
WITH c AS (SELECT DISTINCT course_id, course_name FROM courses WHERE course_name IS NOT NULL)
SELECT 'id_with_names' AS kind, course_id AS value, list_sort(list(DISTINCT course_name)) AS members
FROM c GROUP BY course_id HAVING count(DISTINCT course_name) >= 2
UNION ALL
SELECT 'name_with_ids', course_name, list_sort(list(DISTINCT course_id))
FROM c GROUP BY course_name HAVING count(DISTINCT course_id) >= 2
