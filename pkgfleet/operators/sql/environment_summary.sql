WITH held AS (SELECT env_id, count(DISTINCT version_id) AS n FROM environment_package GROUP BY env_id)
SELECT min(e.env_name) AS env_name, CAST(sum(held.n) AS BIGINT) AS total_packages
FROM environment e LEFT JOIN held ON held.env_id = e.env_id
GROUP BY strip_accents(lower(e.env_name))
HAVING sum(held.n) > 0
