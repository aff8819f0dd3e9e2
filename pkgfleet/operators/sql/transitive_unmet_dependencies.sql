WITH RECURSIVE edges AS (
  SELECT DISTINCT dependent_version_id, required_package_id FROM version_dependency),
reach(root, pkg) AS (
  SELECT dependent_version_id, required_package_id FROM edges
  UNION
  SELECT r.root, e.required_package_id
  FROM reach r
  JOIN package_version v ON v.package_id = r.pkg
  JOIN edges e ON e.dependent_version_id = v.version_id),
inst AS (SELECT DISTINCT env_id, version_id FROM environment_package),
needed AS (SELECT DISTINCT i.env_id, r.pkg FROM inst i JOIN reach r ON r.root = i.version_id),
met AS (SELECT DISTINCT i.env_id, v.package_id FROM inst i JOIN package_version v ON v.version_id = i.version_id)
SELECT n.env_id, n.pkg AS package_id FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM met m WHERE m.env_id = n.env_id AND m.package_id = n.pkg)
