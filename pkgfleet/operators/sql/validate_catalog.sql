SELECT 'app_user' AS table_name, 'DUPLICATE_KEY' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id) ELSE 0 END AS _pk_n, CASE WHEN username IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(username))) ELSE 0 END AS _u0_n, CASE WHEN email IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(email))) ELSE 0 END AS _u1_n FROM app_user t) WHERE _pk_n > 1 OR _u0_n > 1 OR _u1_n > 1 HAVING count(*) > 0
UNION ALL
SELECT 'app_user' AS table_name, 'NOT_NULL' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id) ELSE 0 END AS _pk_n, CASE WHEN username IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(username))) ELSE 0 END AS _u0_n, CASE WHEN email IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(email))) ELSE 0 END AS _u1_n FROM app_user t) WHERE user_id IS NULL OR username IS NULL OR email IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'app_user' AS table_name, 'TOO_LONG' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id) ELSE 0 END AS _pk_n, CASE WHEN username IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(username))) ELSE 0 END AS _u0_n, CASE WHEN email IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(email))) ELSE 0 END AS _u1_n FROM app_user t) WHERE coalesce(length(username) > 100, false) OR coalesce(length(email) > 255, false) HAVING count(*) > 0
UNION ALL
SELECT 'software_package' AS table_name, 'DUPLICATE_KEY' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN package_id IS NOT NULL THEN count(*) OVER (PARTITION BY package_id) ELSE 0 END AS _pk_n, CASE WHEN package_name IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(package_name))) ELSE 0 END AS _u0_n FROM software_package t) WHERE _pk_n > 1 OR _u0_n > 1 HAVING count(*) > 0
UNION ALL
SELECT 'software_package' AS table_name, 'NOT_NULL' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN package_id IS NOT NULL THEN count(*) OVER (PARTITION BY package_id) ELSE 0 END AS _pk_n, CASE WHEN package_name IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(package_name))) ELSE 0 END AS _u0_n FROM software_package t) WHERE package_id IS NULL OR package_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'software_package' AS table_name, 'TOO_LONG' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN package_id IS NOT NULL THEN count(*) OVER (PARTITION BY package_id) ELSE 0 END AS _pk_n, CASE WHEN package_name IS NOT NULL THEN count(*) OVER (PARTITION BY strip_accents(lower(package_name))) ELSE 0 END AS _u0_n FROM software_package t) WHERE coalesce(length(package_name) > 100, false) HAVING count(*) > 0
UNION ALL
SELECT 'package_version' AS table_name, 'DUPLICATE_KEY' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id IS NOT NULL THEN count(*) OVER (PARTITION BY version_id) ELSE 0 END AS _pk_n, (package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = t.package_id)) AS _o_package_id FROM package_version t) WHERE _pk_n > 1 HAVING count(*) > 0
UNION ALL
SELECT 'package_version' AS table_name, 'NOT_NULL' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id IS NOT NULL THEN count(*) OVER (PARTITION BY version_id) ELSE 0 END AS _pk_n, (package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = t.package_id)) AS _o_package_id FROM package_version t) WHERE version_id IS NULL OR package_id IS NULL OR version_no IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'package_version' AS table_name, 'TOO_LONG' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id IS NOT NULL THEN count(*) OVER (PARTITION BY version_id) ELSE 0 END AS _pk_n, (package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = t.package_id)) AS _o_package_id FROM package_version t) WHERE coalesce(length(version_no) > 50, false) HAVING count(*) > 0
UNION ALL
SELECT 'package_version' AS table_name, 'ORPHAN' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id IS NOT NULL THEN count(*) OVER (PARTITION BY version_id) ELSE 0 END AS _pk_n, (package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = t.package_id)) AS _o_package_id FROM package_version t) WHERE _o_package_id HAVING count(*) > 0
UNION ALL
SELECT 'environment' AS table_name, 'DUPLICATE_KEY' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN env_id IS NOT NULL THEN count(*) OVER (PARTITION BY env_id) ELSE 0 END AS _pk_n, (user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_user p WHERE p.user_id = t.user_id)) AS _o_user_id FROM environment t) WHERE _pk_n > 1 HAVING count(*) > 0
UNION ALL
SELECT 'environment' AS table_name, 'NOT_NULL' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN env_id IS NOT NULL THEN count(*) OVER (PARTITION BY env_id) ELSE 0 END AS _pk_n, (user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_user p WHERE p.user_id = t.user_id)) AS _o_user_id FROM environment t) WHERE env_id IS NULL OR user_id IS NULL OR env_name IS NULL OR created_at IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'environment' AS table_name, 'TOO_LONG' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN env_id IS NOT NULL THEN count(*) OVER (PARTITION BY env_id) ELSE 0 END AS _pk_n, (user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_user p WHERE p.user_id = t.user_id)) AS _o_user_id FROM environment t) WHERE coalesce(length(env_name) > 100, false) HAVING count(*) > 0
UNION ALL
SELECT 'environment' AS table_name, 'ORPHAN' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN env_id IS NOT NULL THEN count(*) OVER (PARTITION BY env_id) ELSE 0 END AS _pk_n, (user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_user p WHERE p.user_id = t.user_id)) AS _o_user_id FROM environment t) WHERE _o_user_id HAVING count(*) > 0
UNION ALL
SELECT 'environment_package' AS table_name, 'DUPLICATE_KEY' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN env_id IS NOT NULL AND version_id IS NOT NULL THEN count(*) OVER (PARTITION BY env_id, version_id) ELSE 0 END AS _pk_n, (env_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM environment p WHERE p.env_id = t.env_id)) AS _o_env_id, (version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id)) AS _o_version_id FROM environment_package t) WHERE _pk_n > 1 HAVING count(*) > 0
UNION ALL
SELECT 'environment_package' AS table_name, 'NOT_NULL' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN env_id IS NOT NULL AND version_id IS NOT NULL THEN count(*) OVER (PARTITION BY env_id, version_id) ELSE 0 END AS _pk_n, (env_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM environment p WHERE p.env_id = t.env_id)) AS _o_env_id, (version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id)) AS _o_version_id FROM environment_package t) WHERE env_id IS NULL OR version_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'environment_package' AS table_name, 'ORPHAN' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN env_id IS NOT NULL AND version_id IS NOT NULL THEN count(*) OVER (PARTITION BY env_id, version_id) ELSE 0 END AS _pk_n, (env_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM environment p WHERE p.env_id = t.env_id)) AS _o_env_id, (version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id)) AS _o_version_id FROM environment_package t) WHERE _o_env_id OR _o_version_id HAVING count(*) > 0
UNION ALL
SELECT 'version_dependency' AS table_name, 'DUPLICATE_KEY' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN dependent_version_id IS NOT NULL AND required_package_id IS NOT NULL THEN count(*) OVER (PARTITION BY dependent_version_id, required_package_id) ELSE 0 END AS _pk_n, (dependent_version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.dependent_version_id)) AS _o_dependent_version_id, (required_package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = t.required_package_id)) AS _o_required_package_id FROM version_dependency t) WHERE _pk_n > 1 HAVING count(*) > 0
UNION ALL
SELECT 'version_dependency' AS table_name, 'NOT_NULL' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN dependent_version_id IS NOT NULL AND required_package_id IS NOT NULL THEN count(*) OVER (PARTITION BY dependent_version_id, required_package_id) ELSE 0 END AS _pk_n, (dependent_version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.dependent_version_id)) AS _o_dependent_version_id, (required_package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = t.required_package_id)) AS _o_required_package_id FROM version_dependency t) WHERE dependent_version_id IS NULL OR required_package_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'version_dependency' AS table_name, 'TOO_LONG' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN dependent_version_id IS NOT NULL AND required_package_id IS NOT NULL THEN count(*) OVER (PARTITION BY dependent_version_id, required_package_id) ELSE 0 END AS _pk_n, (dependent_version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.dependent_version_id)) AS _o_dependent_version_id, (required_package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = t.required_package_id)) AS _o_required_package_id FROM version_dependency t) WHERE coalesce(length(constraint_desc) > 255, false) HAVING count(*) > 0
UNION ALL
SELECT 'version_dependency' AS table_name, 'ORPHAN' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN dependent_version_id IS NOT NULL AND required_package_id IS NOT NULL THEN count(*) OVER (PARTITION BY dependent_version_id, required_package_id) ELSE 0 END AS _pk_n, (dependent_version_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.dependent_version_id)) AS _o_dependent_version_id, (required_package_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM software_package p WHERE p.package_id = t.required_package_id)) AS _o_required_package_id FROM version_dependency t) WHERE _o_dependent_version_id OR _o_required_package_id HAVING count(*) > 0
UNION ALL
SELECT 'conflict_pair' AS table_name, 'DUPLICATE_KEY' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id_1 IS NOT NULL AND version_id_2 IS NOT NULL THEN count(*) OVER (PARTITION BY version_id_1, version_id_2) ELSE 0 END AS _pk_n, (version_id_1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_1)) AS _o_version_id_1, (version_id_2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_2)) AS _o_version_id_2 FROM conflict_pair t) WHERE _pk_n > 1 HAVING count(*) > 0
UNION ALL
SELECT 'conflict_pair' AS table_name, 'NOT_NULL' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id_1 IS NOT NULL AND version_id_2 IS NOT NULL THEN count(*) OVER (PARTITION BY version_id_1, version_id_2) ELSE 0 END AS _pk_n, (version_id_1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_1)) AS _o_version_id_1, (version_id_2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_2)) AS _o_version_id_2 FROM conflict_pair t) WHERE version_id_1 IS NULL OR version_id_2 IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'conflict_pair' AS table_name, 'TOO_LONG' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id_1 IS NOT NULL AND version_id_2 IS NOT NULL THEN count(*) OVER (PARTITION BY version_id_1, version_id_2) ELSE 0 END AS _pk_n, (version_id_1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_1)) AS _o_version_id_1, (version_id_2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_2)) AS _o_version_id_2 FROM conflict_pair t) WHERE coalesce(length(reason) > 255, false) HAVING count(*) > 0
UNION ALL
SELECT 'conflict_pair' AS table_name, 'PAIR_ORDER' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id_1 IS NOT NULL AND version_id_2 IS NOT NULL THEN count(*) OVER (PARTITION BY version_id_1, version_id_2) ELSE 0 END AS _pk_n, (version_id_1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_1)) AS _o_version_id_1, (version_id_2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_2)) AS _o_version_id_2 FROM conflict_pair t) WHERE coalesce(version_id_1 >= version_id_2, false) HAVING count(*) > 0
UNION ALL
SELECT 'conflict_pair' AS table_name, 'ORPHAN' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN version_id_1 IS NOT NULL AND version_id_2 IS NOT NULL THEN count(*) OVER (PARTITION BY version_id_1, version_id_2) ELSE 0 END AS _pk_n, (version_id_1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_1)) AS _o_version_id_1, (version_id_2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM package_version p WHERE p.version_id = t.version_id_2)) AS _o_version_id_2 FROM conflict_pair t) WHERE _o_version_id_1 OR _o_version_id_2 HAVING count(*) > 0
UNION ALL
SELECT 'install_audit_log' AS table_name, 'DUPLICATE_KEY' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN audit_id IS NOT NULL THEN count(*) OVER (PARTITION BY audit_id) ELSE 0 END AS _pk_n FROM install_audit_log t) WHERE _pk_n > 1 HAVING count(*) > 0
UNION ALL
SELECT 'install_audit_log' AS table_name, 'NOT_NULL' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN audit_id IS NOT NULL THEN count(*) OVER (PARTITION BY audit_id) ELSE 0 END AS _pk_n FROM install_audit_log t) WHERE audit_id IS NULL OR env_id IS NULL OR version_id IS NULL OR action IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'install_audit_log' AS table_name, 'TOO_LONG' AS rule, count(*) AS n_rows FROM (SELECT *, CASE WHEN audit_id IS NOT NULL THEN count(*) OVER (PARTITION BY audit_id) ELSE 0 END AS _pk_n FROM install_audit_log t) WHERE coalesce(length(action) > 50, false) HAVING count(*) > 0
