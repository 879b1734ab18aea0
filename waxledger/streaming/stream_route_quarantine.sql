SELECT kind, coalesce(reason, 'ok') AS verdict, count(*) AS n_pages FROM ${parsed_pages} GROUP BY ALL
