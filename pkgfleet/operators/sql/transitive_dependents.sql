WITH RECURSIVE edges AS (
  SELECT DISTINCT dependent_version_id, required_package_id FROM version_dependency),
reach(root, pkg) AS (
  SELECT dependent_version_id, required_package_id FROM edges
  UNION
  SELECT r.root, e.required_package_id
  FROM reach r
  JOIN package_version v ON v.package_id = r.pkg
  JOIN edges e ON e.dependent_version_id = v.version_id),
inst AS (SELECT DISTINCT env_id, version_id FROM environment_package)
SELECT r.pkg AS package_id, count(DISTINCT r.root) AS dependent_versions, count(DISTINCT i.env_id) AS environments
FROM reach r LEFT JOIN inst i ON i.version_id = r.root
GROUP BY r.pkg
