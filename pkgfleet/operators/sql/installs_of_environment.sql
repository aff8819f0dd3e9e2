SELECT env_id, version_id, is_active FROM environment_package WHERE env_id = 1
