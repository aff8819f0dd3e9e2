WITH inst AS (SELECT DISTINCT env_id, version_id FROM environment_package),
met AS (SELECT DISTINCT i.env_id, v.package_id FROM inst i JOIN package_version v ON v.version_id = i.version_id)
SELECT DISTINCT i.env_id, i.version_id, d.required_package_id
FROM inst i JOIN version_dependency d ON d.dependent_version_id = i.version_id
WHERE NOT EXISTS (SELECT 1 FROM met m WHERE m.env_id = i.env_id AND m.package_id = d.required_package_id)
