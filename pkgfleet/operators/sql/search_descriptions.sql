SELECT package_id, package_name, description
FROM software_package
WHERE contains(strip_accents(lower(description)), strip_accents(lower('graphics')))
