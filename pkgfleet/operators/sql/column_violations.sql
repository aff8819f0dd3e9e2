SELECT 'app_user' AS table_name, coalesce(CAST(user_id AS VARCHAR), 'null') AS key_value, 'user_id' AS column_name, 'NOT_NULL' AS rule FROM app_user WHERE user_id IS NULL
UNION
SELECT 'app_user' AS table_name, coalesce(CAST(user_id AS VARCHAR), 'null') AS key_value, 'username' AS column_name, 'NOT_NULL' AS rule FROM app_user WHERE username IS NULL
UNION
SELECT 'app_user' AS table_name, coalesce(CAST(user_id AS VARCHAR), 'null') AS key_value, 'email' AS column_name, 'NOT_NULL' AS rule FROM app_user WHERE email IS NULL
UNION
SELECT 'app_user', coalesce(CAST(user_id AS VARCHAR), 'null'), 'username', 'TOO_LONG' FROM app_user WHERE length(username) > 100
UNION
SELECT 'app_user', coalesce(CAST(user_id AS VARCHAR), 'null'), 'email', 'TOO_LONG' FROM app_user WHERE length(email) > 255
UNION
SELECT 'software_package' AS table_name, coalesce(CAST(package_id AS VARCHAR), 'null') AS key_value, 'package_id' AS column_name, 'NOT_NULL' AS rule FROM software_package WHERE package_id IS NULL
UNION
SELECT 'software_package' AS table_name, coalesce(CAST(package_id AS VARCHAR), 'null') AS key_value, 'package_name' AS column_name, 'NOT_NULL' AS rule FROM software_package WHERE package_name IS NULL
UNION
SELECT 'software_package', coalesce(CAST(package_id AS VARCHAR), 'null'), 'package_name', 'TOO_LONG' FROM software_package WHERE length(package_name) > 100
UNION
SELECT 'package_version' AS table_name, coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, 'version_id' AS column_name, 'NOT_NULL' AS rule FROM package_version WHERE version_id IS NULL
UNION
SELECT 'package_version' AS table_name, coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, 'package_id' AS column_name, 'NOT_NULL' AS rule FROM package_version WHERE package_id IS NULL
UNION
SELECT 'package_version' AS table_name, coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, 'version_no' AS column_name, 'NOT_NULL' AS rule FROM package_version WHERE version_no IS NULL
UNION
SELECT 'package_version', coalesce(CAST(version_id AS VARCHAR), 'null'), 'version_no', 'TOO_LONG' FROM package_version WHERE length(version_no) > 50
UNION
SELECT 'environment' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') AS key_value, 'env_id' AS column_name, 'NOT_NULL' AS rule FROM environment WHERE env_id IS NULL
UNION
SELECT 'environment' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') AS key_value, 'user_id' AS column_name, 'NOT_NULL' AS rule FROM environment WHERE user_id IS NULL
UNION
SELECT 'environment' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') AS key_value, 'env_name' AS column_name, 'NOT_NULL' AS rule FROM environment WHERE env_name IS NULL
UNION
SELECT 'environment' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') AS key_value, 'created_at' AS column_name, 'NOT_NULL' AS rule FROM environment WHERE created_at IS NULL
UNION
SELECT 'environment', coalesce(CAST(env_id AS VARCHAR), 'null'), 'env_name', 'TOO_LONG' FROM environment WHERE length(env_name) > 100
UNION
SELECT 'environment_package' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, 'env_id' AS column_name, 'NOT_NULL' AS rule FROM environment_package WHERE env_id IS NULL
UNION
SELECT 'environment_package' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, 'version_id' AS column_name, 'NOT_NULL' AS rule FROM environment_package WHERE version_id IS NULL
UNION
SELECT 'version_dependency' AS table_name, coalesce(CAST(dependent_version_id AS VARCHAR), 'null') || ',' || coalesce(CAST(required_package_id AS VARCHAR), 'null') AS key_value, 'dependent_version_id' AS column_name, 'NOT_NULL' AS rule FROM version_dependency WHERE dependent_version_id IS NULL
UNION
SELECT 'version_dependency' AS table_name, coalesce(CAST(dependent_version_id AS VARCHAR), 'null') || ',' || coalesce(CAST(required_package_id AS VARCHAR), 'null') AS key_value, 'required_package_id' AS column_name, 'NOT_NULL' AS rule FROM version_dependency WHERE required_package_id IS NULL
UNION
SELECT 'version_dependency', coalesce(CAST(dependent_version_id AS VARCHAR), 'null') || ',' || coalesce(CAST(required_package_id AS VARCHAR), 'null'), 'constraint_desc', 'TOO_LONG' FROM version_dependency WHERE length(constraint_desc) > 255
UNION
SELECT 'conflict_pair' AS table_name, coalesce(CAST(version_id_1 AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id_2 AS VARCHAR), 'null') AS key_value, 'version_id_1' AS column_name, 'NOT_NULL' AS rule FROM conflict_pair WHERE version_id_1 IS NULL
UNION
SELECT 'conflict_pair' AS table_name, coalesce(CAST(version_id_1 AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id_2 AS VARCHAR), 'null') AS key_value, 'version_id_2' AS column_name, 'NOT_NULL' AS rule FROM conflict_pair WHERE version_id_2 IS NULL
UNION
SELECT 'conflict_pair', coalesce(CAST(version_id_1 AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id_2 AS VARCHAR), 'null'), 'reason', 'TOO_LONG' FROM conflict_pair WHERE length(reason) > 255
UNION
SELECT 'install_audit_log' AS table_name, coalesce(CAST(audit_id AS VARCHAR), 'null') AS key_value, 'audit_id' AS column_name, 'NOT_NULL' AS rule FROM install_audit_log WHERE audit_id IS NULL
UNION
SELECT 'install_audit_log' AS table_name, coalesce(CAST(audit_id AS VARCHAR), 'null') AS key_value, 'env_id' AS column_name, 'NOT_NULL' AS rule FROM install_audit_log WHERE env_id IS NULL
UNION
SELECT 'install_audit_log' AS table_name, coalesce(CAST(audit_id AS VARCHAR), 'null') AS key_value, 'version_id' AS column_name, 'NOT_NULL' AS rule FROM install_audit_log WHERE version_id IS NULL
UNION
SELECT 'install_audit_log' AS table_name, coalesce(CAST(audit_id AS VARCHAR), 'null') AS key_value, 'action' AS column_name, 'NOT_NULL' AS rule FROM install_audit_log WHERE action IS NULL
UNION
SELECT 'install_audit_log', coalesce(CAST(audit_id AS VARCHAR), 'null'), 'action', 'TOO_LONG' FROM install_audit_log WHERE length(action) > 50
UNION
SELECT 'conflict_pair', coalesce(CAST(version_id_1 AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id_2 AS VARCHAR), 'null'), 'version_id_1', 'PAIR_ORDER' FROM conflict_pair WHERE version_id_1 >= version_id_2
