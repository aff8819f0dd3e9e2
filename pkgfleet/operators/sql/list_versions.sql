SELECT v.version_id, p.package_name, v.version_no,
       'ID ' || v.version_id || ' - ' || p.package_name || ' (v' || v.version_no || ')' AS label
FROM package_version v JOIN software_package p ON p.package_id = v.package_id
ORDER BY strip_accents(lower(p.package_name)), strip_accents(lower(v.version_no))
