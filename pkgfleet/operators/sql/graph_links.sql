SELECT 'V_' || d.dependent_version_id AS source, 'P_' || d.required_package_id AS target
FROM version_dependency d
JOIN package_version v ON v.version_id = d.dependent_version_id
JOIN software_package p1 ON p1.package_id = v.package_id
JOIN software_package p2 ON p2.package_id = d.required_package_id
