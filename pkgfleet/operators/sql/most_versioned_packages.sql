WITH counts AS (SELECT package_id, count(*) AS version_count FROM package_version GROUP BY package_id)
SELECT package_id, version_count FROM counts
WHERE version_count = (SELECT max(version_count) FROM counts)
