SELECT kind, count(*) AS n_compositions FROM ${classed_compositions} GROUP BY ALL
