WITH inst AS (
  SELECT env_id, version_id, bool_or(coalesce(is_active = 1, false)) AS act
  FROM environment_package GROUP BY env_id, version_id),
x AS (SELECT i.env_id, i.version_id, i.act, v.package_id FROM inst i JOIN package_version v ON v.version_id = i.version_id)
SELECT x.package_id, count(DISTINCT x.env_id) AS environments,
       count(DISTINCT CASE WHEN x.act THEN x.env_id END) AS active_environments,
       count(DISTINCT e.user_id) AS users, count(DISTINCT x.version_id) AS versions_installed
FROM x LEFT JOIN environment e ON e.env_id = x.env_id
GROUP BY x.package_id
