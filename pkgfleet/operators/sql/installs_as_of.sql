WITH ranked AS (
  SELECT env_id, version_id, action, action_timestamp,
         row_number() OVER (PARTITION BY env_id, version_id ORDER BY action_timestamp DESC, audit_id DESC) AS r
  FROM install_audit_log
  WHERE action_timestamp IS NOT NULL AND action_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT env_id, version_id, action_timestamp AS since FROM ranked WHERE r = 1 AND action = 'INSTALLED'
