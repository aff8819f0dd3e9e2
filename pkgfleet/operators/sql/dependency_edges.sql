SELECT d.dependent_version_id AS version_id, p1.package_name AS dependent_pkg_name,
       v.version_no AS dependent_version_no, d.required_package_id, p2.package_name AS required_pkg_name,
       d.constraint_desc
FROM version_dependency d
JOIN package_version v ON v.version_id = d.dependent_version_id
JOIN software_package p1 ON p1.package_id = v.package_id
JOIN software_package p2 ON p2.package_id = d.required_package_id
