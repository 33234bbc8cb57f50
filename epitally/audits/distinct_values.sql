-- uses: clean_registry, screening_only
SELECT 'disease' AS check_name, disease AS seen_value FROM clean_registry
UNION SELECT 'lhj', lhj FROM clean_registry
UNION SELECT 'screening_status', case_status FROM screening_only
