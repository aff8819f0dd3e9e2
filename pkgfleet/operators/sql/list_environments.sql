SELECT env_id, env_name, 'Env ' || env_id || ': ' || env_name AS label FROM environment ORDER BY env_id
