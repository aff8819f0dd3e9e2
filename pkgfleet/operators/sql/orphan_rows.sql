SELECT 'package_version' AS table_name, coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, 'package_id' AS column_name
FROM package_version c WHERE package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = c.package_id)
UNION
SELECT 'environment' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') AS key_value, 'user_id' AS column_name
FROM environment c WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_user p WHERE p.user_id = c.user_id)
UNION
SELECT 'environment_package' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, 'env_id' AS column_name
FROM environment_package c WHERE env_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM environment p WHERE p.env_id = c.env_id)
UNION
SELECT 'environment_package' AS table_name, coalesce(CAST(env_id AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id AS VARCHAR), 'null') AS key_value, 'version_id' AS column_name
FROM environment_package c WHERE version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = c.version_id)
UNION
SELECT 'version_dependency' AS table_name, coalesce(CAST(dependent_version_id AS VARCHAR), 'null') || ',' || coalesce(CAST(required_package_id AS VARCHAR), 'null') AS key_value, 'dependent_version_id' AS column_name
FROM version_dependency c WHERE dependent_version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = c.dependent_version_id)
UNION
SELECT 'version_dependency' AS table_name, coalesce(CAST(dependent_version_id AS VARCHAR), 'null') || ',' || coalesce(CAST(required_package_id AS VARCHAR), 'null') AS key_value, 'required_package_id' AS column_name
FROM version_dependency c WHERE required_package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = c.required_package_id)
UNION
SELECT 'conflict_pair' AS table_name, coalesce(CAST(version_id_1 AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id_2 AS VARCHAR), 'null') AS key_value, 'version_id_1' AS column_name
FROM conflict_pair c WHERE version_id_1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = c.version_id_1)
UNION
SELECT 'conflict_pair' AS table_name, coalesce(CAST(version_id_1 AS VARCHAR), 'null') || ',' || coalesce(CAST(version_id_2 AS VARCHAR), 'null') AS key_value, 'version_id_2' AS column_name
FROM conflict_pair c WHERE version_id_2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = c.version_id_2)
