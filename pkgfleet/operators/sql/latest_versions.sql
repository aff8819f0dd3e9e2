SELECT v.package_id, v.version_id, v.version_no, v.release_date
FROM package_version v
WHERE v.release_date = (SELECT max(release_date) FROM package_version w WHERE w.package_id = v.package_id)
