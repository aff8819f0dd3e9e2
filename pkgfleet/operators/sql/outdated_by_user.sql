SELECT u.user_id, min(u.username) AS username, count(*) AS outdated_installs,
       count(DISTINCT i.env_id) AS environments, count(DISTINCT v.package_id) AS packages
FROM (SELECT DISTINCT env_id, version_id FROM environment_package) i
JOIN environment e ON e.env_id = i.env_id
JOIN app_user u ON u.user_id = e.user_id
JOIN package_version v ON v.version_id = i.version_id
JOIN software_package p ON p.package_id = v.package_id
WHERE v.release_date < (SELECT max(v2.release_date) FROM package_version v2 WHERE v2.package_id = v.package_id)
GROUP BY u.user_id
