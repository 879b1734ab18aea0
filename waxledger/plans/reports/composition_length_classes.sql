SELECT category, count(*) AS n_compositions FROM ${classed_compositions} WHERE length IS NOT NULL GROUP BY ALL
