SELECT 'app_user' AS table_name, 'user_id' AS key_name, coalesce(CAST(user_id AS VARCHAR), 'null') AS key_value, count(*) AS n
FROM app_user WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'software_package' AS table_name, 'package_id' AS key_name, coalesce(CAST(package_id AS VARCHAR), 'null') AS key_value, count(*) AS n
FROM software_package WHERE package_id IS NOT NULL GROUP BY package_id HAVING count(*) > 1
UNION ALL
SELECT 'package_version' AS table_name, 'version_id' AS key_name, coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, count(*) AS n
FROM package_version WHERE version_id IS NOT NULL GROUP BY version_id HAVING count(*) > 1
UNION ALL
SELECT 'environment' AS table_name, 'env_id' AS key_name, coalesce(CAST(env_id AS VARCHAR), 'null') AS key_value, count(*) AS n
FROM environment WHERE env_id IS NOT NULL GROUP BY env_id HAVING count(*) > 1
UNION ALL
SELECT 'environment_package' AS table_name, 'env_id,version_id' AS key_name, coalesce(CAST(env_id AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, count(*) AS n
FROM environment_package WHERE env_id IS NOT NULL AND version_id IS NOT NULL GROUP BY env_id, version_id HAVING count(*) > 1
UNION ALL
SELECT 'version_dependency' AS table_name, 'dependent_version_id,required_package_id' AS key_name, coalesce(CAST(dependent_version_id AS VARCHAR), 'null') || ',' || coalesce(CAST(required_package_id AS VARCHAR), 'null') AS key_value, count(*) AS n
FROM version_dependency WHERE dependent_version_id IS NOT NULL AND required_package_id IS NOT NULL GROUP BY dependent_version_id, required_package_id HAVING count(*) > 1
UNION ALL
SELECT 'conflict_pair' AS table_name, 'version_id_1,version_id_2' AS key_name, coalesce(CAST(version_id_1 AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id_2 AS VARCHAR), 'null') AS key_value, count(*) AS n
FROM conflict_pair WHERE version_id_1 IS NOT NULL AND version_id_2 IS NOT NULL GROUP BY version_id_1, version_id_2 HAVING count(*) > 1
UNION ALL
SELECT 'install_audit_log' AS table_name, 'audit_id' AS key_name, coalesce(CAST(audit_id AS VARCHAR), 'null') AS key_value, count(*) AS n
FROM install_audit_log WHERE audit_id IS NOT NULL GROUP BY audit_id HAVING count(*) > 1
UNION ALL
SELECT 'app_user', 'username', min(username), count(*)
FROM app_user WHERE username IS NOT NULL GROUP BY strip_accents(lower(username)) HAVING count(*) > 1
UNION ALL
SELECT 'app_user', 'email', min(email), count(*)
FROM app_user WHERE email IS NOT NULL GROUP BY strip_accents(lower(email)) HAVING count(*) > 1
UNION ALL
SELECT 'software_package', 'package_name', min(package_name), count(*)
FROM software_package WHERE package_name IS NOT NULL GROUP BY strip_accents(lower(package_name)) HAVING count(*) > 1
