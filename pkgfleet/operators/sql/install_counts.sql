SELECT env_id, count(DISTINCT version_id) AS installed_count
FROM environment_package
GROUP BY env_id
