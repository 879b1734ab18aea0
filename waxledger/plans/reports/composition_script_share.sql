SELECT kind, ((20000 * n_compositions + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS pct
FROM (SELECT *, (SELECT count(*) FROM compositions) AS total FROM ${composition_script_counts})
