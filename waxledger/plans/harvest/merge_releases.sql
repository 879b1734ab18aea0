SELECT *, false AS inserted FROM releases
UNION ALL
SELECT *, true FROM ${extract_releases} ANTI JOIN releases USING (id_release)
