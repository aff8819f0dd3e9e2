WITH g AS (
  SELECT txn_id,
         min(user_id) AS user_id, max(user_id) AS user_hi, min(env_name) AS env_name, max(env_name) AS name_hi,
         bool_or(version_id IS NULL OR version_id NOT IN (SELECT version_id FROM package_version)) AS bad_version,
         count(version_id) AS n_versions, count(DISTINCT version_id) AS n_distinct
  FROM env_setup_request GROUP BY txn_id),
clash AS (
  SELECT DISTINCT a.txn_id FROM env_setup_request a
  JOIN env_setup_request b ON a.txn_id = b.txn_id
  JOIN conflict_pair c ON (c.version_id_1 = a.version_id AND c.version_id_2 = b.version_id)
  WHERE c.version_id_1 <> c.version_id_2),
v AS (
  SELECT g.*, CASE
      WHEN user_id <> user_hi OR env_name <> name_hi THEN 'INCONSISTENT'
      WHEN user_id NOT IN (SELECT user_id FROM app_user) THEN 'UNKNOWN_USER'
      WHEN bad_version THEN 'UNKNOWN_VERSION'
      WHEN n_versions > n_distinct THEN 'REPEATED_VERSION'
      WHEN txn_id IN (SELECT txn_id FROM clash) THEN 'CONFLICT'
      ELSE 'CREATED' END AS verdict
  FROM g)
SELECT txn_id, verdict,
       CASE WHEN verdict = 'CREATED'
            THEN (SELECT max(env_id) FROM environment) + row_number() OVER (PARTITION BY verdict = 'CREATED' ORDER BY txn_id) END AS env_id,
       CASE WHEN verdict = 'CREATED' THEN n_distinct ELSE 0 END AS n_installs
FROM v
