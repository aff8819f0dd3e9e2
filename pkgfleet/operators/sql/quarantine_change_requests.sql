WITH r AS (
  SELECT seq, any_value(ts) AS ts, any_value(env_id) AS env_id, any_value(version_id) AS version_id,
         upper(regexp_replace(any_value(op), '^\s+|\s+$', '', 'g')) AS op
  FROM change_request GROUP BY seq)
SELECT seq, 'BAD_OP' AS problem FROM r WHERE op NOT IN ('INSTALL', 'REMOVE')
UNION ALL SELECT seq, 'NULL_ENV' FROM r WHERE env_id IS NULL
UNION ALL SELECT seq, 'NULL_VERSION' FROM r WHERE version_id IS NULL
UNION ALL SELECT seq, 'UNKNOWN_ENV' FROM r WHERE env_id IS NOT NULL AND env_id NOT IN (SELECT env_id FROM environment)
UNION ALL SELECT seq, 'UNKNOWN_VERSION' FROM r
  WHERE version_id IS NOT NULL AND version_id NOT IN (SELECT version_id FROM package_version)
UNION ALL SELECT seq, 'NULL_TS' FROM r WHERE ts IS NULL
