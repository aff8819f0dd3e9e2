WITH edges AS (
  SELECT d.dependent_version_id AS version_id, p1.package_name AS dname, v.version_no AS dno,
         d.required_package_id AS rid, p2.package_name AS rname
  FROM version_dependency d
  JOIN package_version v ON v.version_id = d.dependent_version_id
  JOIN software_package p1 ON p1.package_id = v.package_id
  JOIN software_package p2 ON p2.package_id = d.required_package_id)
SELECT DISTINCT 'V_' || version_id AS node_id, 'version' AS kind, dname || chr(10) || '(v' || dno || ')' AS label, 5 AS size
FROM edges
UNION ALL
SELECT 'P_' || rid, 'package', min(rname), CAST(least(35, 10 + count(*)) AS INTEGER) FROM edges GROUP BY rid
