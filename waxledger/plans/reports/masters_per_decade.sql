SELECT (floor(year / 10)::BIGINT * 10) || 's' AS decade, count(*) AS n_masters FROM masters GROUP BY ALL
