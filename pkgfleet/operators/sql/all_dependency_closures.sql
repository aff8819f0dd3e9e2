WITH RECURSIVE edges AS (
  SELECT DISTINCT dependent_version_id, required_package_id FROM version_dependency),
reach(root, pkg) AS (
  SELECT dependent_version_id, required_package_id FROM edges
  UNION
  SELECT r.root, e.required_package_id
  FROM reach r
  JOIN package_version v ON v.package_id = r.pkg
  JOIN edges e ON e.dependent_version_id = v.version_id)
SELECT root AS dependent_version_id, pkg AS required_package_id FROM reach
