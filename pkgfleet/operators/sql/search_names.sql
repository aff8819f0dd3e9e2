SELECT package_id, package_name, description
FROM software_package
WHERE strip_accents(lower(package_name)) LIKE '%' || strip_accents(lower('lum')) || '%'
