SELECT CAST(timezone('UTC', action_timestamp) AS DATE) AS day, action, count(*) AS n_rows,
       count(DISTINCT env_id) AS environments, count(DISTINCT version_id) AS versions
FROM install_audit_log
WHERE action_timestamp IS NOT NULL
GROUP BY 1, 2
