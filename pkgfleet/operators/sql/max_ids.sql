SELECT 'app_user' AS table_name, 'user_id' AS id_column, max(user_id) AS max_id FROM app_user
UNION ALL SELECT 'software_package', 'package_id', max(package_id) FROM software_package
UNION ALL SELECT 'package_version', 'version_id', max(version_id) FROM package_version
UNION ALL SELECT 'environment', 'env_id', max(env_id) FROM environment
UNION ALL SELECT 'install_audit_log', 'audit_id', max(audit_id) FROM install_audit_log
