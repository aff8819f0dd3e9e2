SELECT ep.env_id, ep.version_id, e.env_name, p.package_name, v.version_no
FROM environment_package ep
JOIN environment e ON e.env_id = ep.env_id
JOIN package_version v ON v.version_id = ep.version_id
JOIN software_package p ON p.package_id = v.package_id
