SELECT version_id, version_no
FROM package_version
WHERE release_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
