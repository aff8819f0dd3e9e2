SELECT d.required_package_id AS package_id, p2.package_name, count(*) AS dependent_count
FROM version_dependency d
JOIN package_version v ON v.version_id = d.dependent_version_id
JOIN software_package p1 ON p1.package_id = v.package_id
JOIN software_package p2 ON p2.package_id = d.required_package_id
GROUP BY d.required_package_id, p2.package_name
