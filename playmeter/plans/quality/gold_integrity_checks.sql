WITH
-- include plans/quality/gold.sql
SELECT *, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM integrity
