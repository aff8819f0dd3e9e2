SELECT 'app_user' AS table_name, count(*) AS rows_written FROM app_user
UNION ALL
SELECT 'software_package' AS table_name, count(*) AS rows_written FROM software_package
UNION ALL
SELECT 'package_version' AS table_name, count(*) AS rows_written FROM package_version
UNION ALL
SELECT 'environment' AS table_name, count(*) AS rows_written FROM environment
UNION ALL
SELECT 'environment_package' AS table_name, count(*) AS rows_written FROM environment_package
UNION ALL
SELECT 'version_dependency' AS table_name, count(*) AS rows_written FROM version_dependency
UNION ALL
SELECT 'conflict_pair' AS table_name, count(*) AS rows_written FROM conflict_pair
UNION ALL
SELECT 'install_audit_log' AS table_name, count(*) AS rows_written FROM install_audit_log
