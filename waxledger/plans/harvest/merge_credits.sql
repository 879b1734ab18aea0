SELECT DISTINCT *, false AS inserted FROM credits
UNION ALL
SELECT *, true FROM (FROM ${extract_credits} EXCEPT FROM credits)
