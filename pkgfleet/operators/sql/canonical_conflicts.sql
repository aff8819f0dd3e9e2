SELECT least(version_id_1, version_id_2) AS version_id_1, greatest(version_id_1, version_id_2) AS version_id_2,
       max(reason) AS reason, count(*) AS n_rows
FROM conflict_pair
WHERE version_id_1 <> version_id_2
GROUP BY 1, 2
