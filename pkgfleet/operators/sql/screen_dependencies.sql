WITH p AS (
  SELECT dependent_version_id, required_package_id, count(*) AS n_rows
  FROM version_dependency GROUP BY dependent_version_id, required_package_id)
SELECT p.dependent_version_id, p.required_package_id, p.n_rows,
       CASE WHEN v.version_id IS NOT NULL AND v.package_id = p.required_package_id THEN 'SELF_DEPENDENCY'
            WHEN v.version_id IS NULL THEN 'UNKNOWN_VERSION'
            WHEN NOT EXISTS (SELECT 1 FROM software_package s WHERE s.package_id = p.required_package_id) THEN 'UNKNOWN_PACKAGE'
            WHEN p.n_rows > 1 THEN 'DUPLICATE'
            ELSE 'ACCEPTED' END AS verdict
FROM p LEFT JOIN package_version v ON v.version_id = p.dependent_version_id
