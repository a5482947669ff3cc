WITH
-- include plans/quality/gold.sql
SELECT *, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT check_name, violations FROM integrity
    WHERE check_name NOT IN ('appid_repeated', 'score_out_of_range', 'price_orphan')
    UNION ALL
    SELECT 'day_without_facts', (count(*) = 0)::BIGINT FROM fact_popularity WHERE day = DATE '2025-03-30'
)
