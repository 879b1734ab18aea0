SELECT DISTINCT id_artist, id_release, role_name FROM ${credit_links} WHERE has_role
