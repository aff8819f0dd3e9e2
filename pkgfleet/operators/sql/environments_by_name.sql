SELECT env_id, user_id, env_name, created_at
FROM environment
WHERE strip_accents(lower(env_name)) = strip_accents(lower('shared_ci_runner'))
