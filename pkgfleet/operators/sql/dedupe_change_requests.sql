SELECT seq, any_value(ts) AS ts, any_value(env_id) AS env_id, any_value(version_id) AS version_id,
       upper(regexp_replace(any_value(op), '^\s+|\s+$', '', 'g')) AS op, any_value(txn_id) AS txn_id,
       count(*) AS copies,
       upper(regexp_replace(any_value(op), '^\s+|\s+$', '', 'g')) IN ('INSTALL', 'REMOVE')
         AND any_value(env_id) IS NOT NULL AND any_value(version_id) IS NOT NULL AS valid
FROM change_request
GROUP BY seq
