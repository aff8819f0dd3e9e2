WITH doomed AS (SELECT version_id FROM package_version WHERE package_id IN (2, 3, 5))
SELECT 'software_package' AS table_name, count(*) AS rows_left FROM software_package WHERE package_id NOT IN (2, 3, 5)
UNION ALL SELECT 'package_version', count(*) FROM package_version WHERE package_id NOT IN (2, 3, 5)
UNION ALL SELECT 'environment_package', count(*) FROM environment_package
  WHERE version_id NOT IN (SELECT version_id FROM doomed)
UNION ALL SELECT 'version_dependency', count(*) FROM version_dependency
  WHERE dependent_version_id NOT IN (SELECT version_id FROM doomed) AND required_package_id NOT IN (2, 3, 5)
UNION ALL SELECT 'conflict_pair', count(*) FROM conflict_pair
  WHERE version_id_1 NOT IN (SELECT version_id FROM doomed) AND version_id_2 NOT IN (SELECT version_id FROM doomed)
UNION ALL SELECT 'install_audit_log', count(*) FROM install_audit_log
