SELECT 'app_user' AS table_name, count(*) AS rows_left FROM app_user WHERE user_id IS NULL OR user_id <> 1
UNION ALL SELECT 'environment', count(*) FROM environment WHERE user_id <> 1
UNION ALL SELECT 'environment_package', count(*) FROM environment_package
  WHERE env_id NOT IN (SELECT env_id FROM environment WHERE user_id = 1)
UNION ALL SELECT 'install_audit_log', count(*) FROM install_audit_log
