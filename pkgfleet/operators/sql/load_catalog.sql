SELECT 'app_user' AS table_name, count(*) AS row_count FROM app_user
UNION ALL
SELECT 'software_package' AS table_name, count(*) AS row_count FROM software_package
UNION ALL
SELECT 'package_version' AS table_name, count(*) AS row_count FROM package_version
UNION ALL
SELECT 'environment' AS table_name, count(*) AS row_count FROM environment
UNION ALL
SELECT 'environment_package' AS table_name, count(*) AS row_count FROM environment_package
UNION ALL
SELECT 'version_dependency' AS table_name, count(*) AS row_count FROM version_dependency
UNION ALL
SELECT 'conflict_pair' AS table_name, count(*) AS row_count FROM conflict_pair
UNION ALL
SELECT 'install_audit_log' AS table_name, count(*) AS row_count FROM install_audit_log
UNION ALL
SELECT 'change_request' AS table_name, count(*) AS row_count FROM change_request
UNION ALL
SELECT 'env_setup_request' AS table_name, count(*) AS row_count FROM env_setup_request
UNION ALL
SELECT 'version_submission' AS table_name, count(*) AS row_count FROM version_submission
UNION ALL
SELECT 'conflict_report' AS table_name, count(*) AS row_count FROM conflict_report
