SELECT version_id, package_id, version_no, release_date
FROM package_version
WHERE strip_accents(lower(version_no)) = strip_accents(lower('1.0.0'))
