WITH act AS (SELECT DISTINCT env_id, version_id FROM environment_package WHERE is_active = 1),
pairs AS (
  SELECT DISTINCT least(version_id_1, version_id_2) AS lo, greatest(version_id_1, version_id_2) AS hi
  FROM conflict_pair WHERE version_id_1 <> version_id_2),
rows AS (
  SELECT e.env_name, p1.package_name AS installed_pkg_1, v1.version_no AS version_1,
         p2.package_name AS conflicting_pkg_2, v2.version_no AS version_2
  FROM pairs c
  JOIN act a1 ON a1.version_id = c.lo
  JOIN act a2 ON a2.version_id = c.hi AND a2.env_id = a1.env_id
  JOIN environment e ON e.env_id = a1.env_id
  JOIN package_version v1 ON v1.version_id = c.lo
  JOIN software_package p1 ON p1.package_id = v1.package_id
  JOIN package_version v2 ON v2.version_id = c.hi
  JOIN software_package p2 ON p2.package_id = v2.package_id)
SELECT min(env_name) AS env_name, min(installed_pkg_1) AS installed_pkg_1, min(version_1) AS version_1,
       min(conflicting_pkg_2) AS conflicting_pkg_2, min(version_2) AS version_2
FROM rows
GROUP BY strip_accents(lower(env_name)), strip_accents(lower(installed_pkg_1)), strip_accents(lower(version_1)),
         strip_accents(lower(conflicting_pkg_2)), strip_accents(lower(version_2))
